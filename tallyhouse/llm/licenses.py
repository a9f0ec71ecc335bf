"""Detect licence and copyright statements using prioritised signature rules.

Running hundreds of patterns (`license_signatures`) on every text would be slow, so a single-pass keyword
prefilter selects the candidate rules first. Overlapping matches are then resolved in two steps:

1. A detection contained in another is suppressed: "General Public License" in "Lesser General Public License".
   For identical spans, the earlier rule takes priority.
2. A remaining detection is suppressed if it overlaps an adjacent detection from an earlier rule.

The scan runs per row using built-in Spark functions and requires no shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from tallyhouse.functions import alias_columns
from tallyhouse.llm.columns import (
    exclusive_prefix_max,
    let,
    positions,
    temp_column_name,
    split_words,
)
from tallyhouse.llm.license_signatures import SIGNATURES, Signature

_RULES_SCHEMA = "array<struct<rule: int, label: string, keywords: array<string>, pattern: string, confidence: double>>"


def scan_licenses(
    documents: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    text_column: str = "text",
) -> DataFrame:
    """Scan for licences and add or replace the `n_words`, `detections`, `licenses` and `score` columns.

    `detections` lists every match in text order: `start` and `end` (zero-based word offsets, end exclusive), the
    `rule` index in `signatures`, its `label` and `confidence`, and a `suppressed` flag. `licenses` holds the sorted,
    distinct labels of the unsuppressed detections, and `score` is their maximum confidence, or 0 if there are none.

    Texts are scanned in full; null or empty texts have zero words. Rows are processed independently, without
    deduplication.
    """

    def scan(words: Column) -> Column:
        return struct(
            *alias_columns(
                n_words=size(words).cast("bigint"),
                detections=_flag_suppressed_matches(
                    _match_signatures(words, signatures)
                ),
            )
        )

    scan_column = temp_column_name(documents, "scan")
    detections = col(scan_column)["detections"]
    unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
    output_columns = {
        "n_words": col(scan_column)["n_words"],
        "detections": detections,
        "licenses": sort_array(array_distinct(unsuppressed["label"])),
        "score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
    }
    return (
        documents.withColumn(scan_column, let(split_words(text_column), scan))
        .withColumns(output_columns)
        .drop(scan_column)
    )


def _build_rules_literal(signatures: Sequence[Signature]) -> Column:
    """Encode the rules as a single literal. Each pattern consumes a leading space and looks ahead for a trailing one."""
    rules = [
        signature._asdict()
        | {
            "rule": index,
            "keywords": signature.keywords.split(),
            "pattern": f" ({signature.pattern})(?= )",
        }
        for index, signature in enumerate(signatures)
    ]
    return from_json(lit(json.dumps(rules)), _RULES_SCHEMA)


def _match_signatures(words: Column, signatures: Sequence[Signature]) -> Column:
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords.split()}
    )

    def match_candidate_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            _build_rules_literal(signatures),
            lambda rule: arrays_overlap(rule["keywords"], matched_keywords),
        )
        padded_text = concat(lit(" "), array_join(words, " "), lit(" "))
        matches = let(
            padded_text,
            lambda text: flatten(
                transform(candidate_rules, lambda rule: _match_rule(rule, text))
            ),
        )
        return when(size(matched_keywords) > 0, matches).otherwise(array())

    return let(
        array_distinct(F.filter(words, lambda word: word.isin(keywords))),
        match_candidate_rules,
    )


def _match_rule(rule: Column, text: Column) -> Column:
    """Return the word spans a rule matches, located by wrapping matches in angle brackets, which no word contains."""

    def extract_spans(tokens: Column) -> Column:
        first_indices = positions(tokens, lambda word: word.startswith("<"))
        last_indices = positions(tokens, lambda word: word.endswith(">"))
        rule_fields = [
            rule[field].alias(field) for field in ("rule", "label", "confidence")
        ]
        return zip_with(
            first_indices,
            last_indices,
            lambda first, last: struct(
                *alias_columns(start=first, end=last + 1), *rule_fields
            ),
        )

    marked_words = split(trim(regexp_replace(text, rule["pattern"], lit(" <$1>"))), " ")
    return when(
        regexp_like(text, rule["pattern"]), let(marked_words, extract_spans)
    ).otherwise(array())


def _flag_suppressed_matches(matches: Column) -> Column:
    """Resolve overlaps and return the matches in text order, each with a `suppressed` flag."""

    def suppresses(neighbour: Column, match: Column) -> Column:
        overlaps = (neighbour["start"] < match["end"]) & (
            match["start"] < neighbour["end"]
        )
        return coalesce(overlaps & (neighbour["rule"] < match["rule"]), lit(False))

    def suppress_by_priority(outer_matches: Column) -> Column:
        def flag_match(match: Column, i: Column) -> Column:
            is_suppressed = suppresses(get(outer_matches, i - 1), match) | suppresses(
                get(outer_matches, i + 1), match
            )
            return match.withField("suppressed", is_suppressed)

        return transform(outer_matches, flag_match)

    def resolve_overlaps(sorted_matches: Column, max_prior_ends: Column) -> Column:
        outer_matches = F.filter(
            sorted_matches, lambda match, i: match["end"] > max_prior_ends[i]
        )
        nested_matches = F.filter(
            sorted_matches, lambda match, i: match["end"] <= max_prior_ends[i]
        )
        suppressed = transform(
            nested_matches, lambda match: match.withField("suppressed", lit(True))
        )
        return sort_array(concat(let(outer_matches, suppress_by_priority), suppressed))

    keyed_matches = transform(
        matches,
        lambda match: struct(
            match["start"], -match["end"], match["rule"], match.alias("match")
        ),
    )
    return let(
        sort_array(keyed_matches)["match"],
        lambda sorted_matches: let(
            exclusive_prefix_max(sorted_matches["end"]),
            lambda max_prior_ends: resolve_overlaps(sorted_matches, max_prior_ends),
        ),
    )
