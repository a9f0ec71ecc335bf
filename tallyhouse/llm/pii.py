"""PII detection and redaction using pattern recognizers and gradient-boosted trees.

Recognizers generate overlapping candidate spans (`pii_candidates`). Candidates that match a strict pattern and pass
validation are marked certain: email addresses, IPv4 addresses, card numbers and international phone numbers. The
rest are scored by boosted trees on format and context features. Scores are calibrated to probabilities on held-out
examples, and a span is accepted if it meets the threshold for its kind, unless another accepted span contains it.

Texts are scanned in full without a shuffle. Null or empty texts have no spans. Rows are processed independently,
including duplicates.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    exp,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    max_by,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions import alias_columns
from tallyhouse.llm.batches import map_slices, sanitize_utf8
from tallyhouse.llm.columns import exclusive_prefix_max, let, temp_column_name
from tallyhouse.llm.examples.personal_data import (
    LABELLED_TEXT_SCHEMA,
    generate_labelled_texts,
)
from tallyhouse.llm.pii_candidates import (
    RECOGNIZERS,
    PII_KINDS,
    Candidate,
    find_candidates,
)
from tallyhouse.llm.trees import TreeEnsemble
from tallyhouse.session import create_local_dataframe, materialise

# Context keywords that typically precede each kind of PII, and those that precede non-PII numbers or codes.
_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|ipv6|host|client|address|server",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|telephone|telefon|tel|call|mobile|cell|fax",
    "national_id": "ssn|social security|tax id|national id|taxpayer",
    "iban": "iban|account|bank|transfer",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|credentials?",
    "birth_date": "born|birth|birthday|dob",
    "address": "lives?|address|resides?|ship|deliver|home",
}
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|tracking|isbn|sku|part|serial|version|build|release|commit|checksum|sha[0-9]*|md5|hash|uuid|"
    "ticket|ref|reference|section|total|published|updated|timestamp"
)

# False negatives cost more than false positives, so thresholds maximise F-beta with this beta.
_RECALL_WEIGHT = 2
_DEFAULT_THRESHOLD = 0.5

_ARROW_TYPES = {str: pa.string(), int: pa.int32(), bool: pa.bool_()}
_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            name: _ARROW_TYPES[field_type]
            for name, field_type in Candidate.__annotations__.items()
        }
    )
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with a linear margin-to-log-odds calibration and per-kind probability thresholds."""

    trees: TreeEnsemble
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, margin: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))

    def threshold(self, kind: Column) -> Column:
        return lit(
            [
                self.thresholds.get(pii_kind, _DEFAULT_THRESHOLD)
                for pii_kind in PII_KINDS
            ]
        )[_kind_index(kind)]


def find_pii(
    documents: DataFrame, model: PiiModel | None = None, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `pii_spans` column. Uses `default_model` if no `model` is given.

    Each span has `start` and `end` (zero-based code point offsets, end exclusive), `kind`, `probability` and a
    `certain` flag. Spans are sorted by start, then by kind in `PII_KINDS` order.
    """
    return _with_spans(documents, model, text_column, "pii_spans")


def redact_pii(
    documents: DataFrame, model: PiiModel | None = None, text_column: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null text becomes an empty string.
    All other columns are unchanged.
    """
    spans_column = temp_column_name(documents, "spans")
    text = sanitize_utf8(text_column)
    redacted = when(
        size(spans_column) > 0, _redact_spans(text, col(spans_column))
    ).otherwise(text)
    return (
        _with_spans(documents, model, text_column, spans_column)
        .withColumn(text_column, redacted)
        .drop(spans_column)
    )


def train_pii_model(
    examples: DataFrame, num_trees: int = 25, max_depth: int = 5
) -> PiiModel:
    """Fit a model on fully annotated examples with columns `text` and `spans` (`kind`, `start`, `end`).

    A candidate is labelled positive if it exactly matches an annotated span. A quarter of the texts are held out
    from tree training for probability calibration and threshold tuning.
    """
    texts = examples.select(
        "spans",
        *alias_columns(held_out=xxhash64("text") % 4 == 0, found=_candidates("text")),
    )
    candidates = texts.select(
        "spans", "held_out", inline(_extract_candidate_features(col("found")))
    ).where(~col("certain"))
    candidate_span = struct("kind", "start", "end")
    is_annotated = exists(
        "spans",
        lambda span: struct(span["kind"], span["start"], span["end"]) == candidate_span,
    )
    label = coalesce(is_annotated.cast("int"), lit(0))
    labelled = materialise(
        candidates.select("kind", "features", "held_out", label.alias("label"))
    )

    training = labelled.where(~col("held_out")).withColumn(
        "features", array_to_vector("features")
    )
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=0,
    )
    ensemble = TreeEnsemble.of_boosted(examples.sparkSession, classifier.fit(training))

    held_out = materialise(
        labelled.where("held_out").select(
            "kind", "label", ensemble.score().alias("margin")
        )
    )
    calibrator = LogisticRegression(regParam=0.001).fit(
        held_out.withColumn("features", array_to_vector(array("margin")))
    )
    calibrated = PiiModel(
        ensemble, float(calibrator.coefficients[0]), calibrator.intercept, {}
    )
    thresholds = _tune_thresholds(
        held_out.withColumn("probability", calibrated.probability(col("margin")))
    )
    return PiiModel(ensemble, calibrated.slope, calibrated.intercept, thresholds)


@cache
def default_model(spark: SparkSession) -> PiiModel:
    """Return a model trained on the built-in labelled examples, cached per session."""
    return train_pii_model(
        create_local_dataframe(
            spark, generate_labelled_texts(), LABELLED_TEXT_SCHEMA
        ).coalesce(1)
    )


def _with_spans(
    documents: DataFrame, model: PiiModel | None, text_column: str, output_column: str
) -> DataFrame:
    model, candidates_column = model or default_model(
        documents.sparkSession
    ), temp_column_name(documents, "candidates")

    def apply_threshold(candidate: Column, margin: Column) -> Column:
        probability = when(candidate["certain"], 1.0).otherwise(
            model.probability(margin)
        )
        span = candidate.dropFields("features").withField("probability", probability)
        return when(probability >= model.threshold(candidate["kind"]), span)

    def drop_nested_spans(spans: Column) -> Column:
        max_prior_ends = exclusive_prefix_max(spans["end"])
        return let(
            max_prior_ends,
            lambda ends: F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > ends[i])
            ),
        )

    accepted = array_compact(
        zip_with(
            candidates_column,
            model.trees.score_each(candidates_column),
            apply_threshold,
        )
    )
    longest_first = _sort_array_by(
        accepted,
        lambda span: [
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
        ],
    )
    spans = _sort_array_by(
        let(longest_first, drop_nested_spans),
        lambda span: [span["start"], _kind_index(span["kind"])],
    )
    with_features = documents.withColumn(
        candidates_column, _candidates(text_column)
    ).withColumn(candidates_column, _extract_candidate_features(col(candidates_column)))
    return with_features.withColumn(output_column, spans).drop(candidates_column)


def _candidates(text_column: str) -> Column:
    def generate_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_candidates(text) for text in texts.to_pylist()],
            _CANDIDATES_ARROW_TYPE,
        )

    return map_slices(
        sanitize_utf8(text_column),
        generate_candidates,
        from_arrow_type(_CANDIDATES_ARROW_TYPE).simpleString(),
    )


def _extract_candidate_features(candidates: Column) -> Column:
    """Map each candidate to a struct of its offsets, kind, `certain` flag and `features`."""

    def extract_features(candidate: Column) -> Column:
        features = [*_format_features(candidate), *_context_features(candidate)]
        span_fields = (
            candidate[field].alias(field)
            for field in ("start", "end", "kind", "certain")
        )
        return struct(
            *span_fields,
            array(*(feature.cast("double") for feature in features)).alias("features"),
        )

    return transform(candidates, extract_features)


def _format_features(candidate: Column) -> list[Column]:
    value = candidate["value"]
    char_ratios = [
        regexp_count(value, lit(pattern)) / length(value)
        for pattern in ("[0-9]", "[a-z]", "[A-Z]")
    ]
    char_counts = [
        regexp_count(value, lit(pattern))
        for pattern in ("[0-9]", " ", "[-_]", r"[./]", r"[(\[{<$*]")
    ]
    pattern_flags = [
        value.rlike(pattern) for pattern in ("^[0+]", "^[3-6]", r"(.)\1{5}")
    ]
    recognizer_one_hot = [
        candidate["generator"] == index for index in range(len(RECOGNIZERS))
    ]
    return [
        candidate["verified"],
        length(value),
        *char_ratios,
        *char_counts,
        *pattern_flags,
        *recognizer_one_hot,
    ]


def _context_features(candidate: Column) -> list[Column]:
    before = lower(candidate["before"])
    after = candidate["after"]

    def is_preceded_by(pattern: str, max_words_between: int) -> Column:
        return before.rlike(
            rf"(?<![a-z])(?:{pattern})(?:\W+\w+){{0,{max_words_between}}}\W*\z"
        )

    has_kind_keyword = coalesce(
        *(
            when(candidate["kind"] == kind, is_preceded_by(pattern, 3))
            for kind, pattern in _CONTEXT_PATTERNS.items()
        )
    )
    inside_token_flags = [before.rlike(r"\w[./-]?\z"), after.rlike(r"^[./-]?\w")]
    has_adjacent_number = before.rlike(r"[0-9] \z") | after.rlike("^ [0-9]")
    return [
        has_kind_keyword,
        is_preceded_by(_NON_PII_CONTEXT_PATTERN, 1),
        *inside_token_flags,
        has_adjacent_number,
    ]


def _tune_thresholds(held_out: DataFrame) -> dict[str, float]:
    """Return the threshold that maximises F-beta for each kind, breaking ties by proximity to the default."""
    grid = held_out.withColumn(
        "threshold", explode(lit([step / 20 for step in range(2, 19)]))
    )
    predicted = col("probability") >= col("threshold")
    actual = col("label") == 1
    beta_squared = _RECALL_WEIGHT**2
    f_beta = try_divide(
        (1 + beta_squared) * count_if(predicted & actual),
        beta_squared * count_if(actual) + count_if(predicted),
    )
    metrics = grid.groupBy("kind", "threshold").agg(f_beta.alias("f_beta"))
    sort_key = struct(
        "f_beta", -F.abs(col("threshold") - _DEFAULT_THRESHOLD), "threshold"
    )
    return dict(metrics.groupBy("kind").agg(max_by("threshold", sort_key)).collect())


def _kind_index(kind: Column) -> Column:
    return array_position(lit(list(PII_KINDS)), kind).cast("int") - 1


def _sort_array_by(items: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    return sort_array(
        transform(items, lambda item: struct(*key_func(item), item.alias("item")))
    )["item"]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices a character array because each `substr` would rescan from the start."""

    def redact(characters: Column, max_prior_ends: Column) -> Column:
        def slice_unredacted(index: Column, end: Column) -> Column:
            start = greatest(max_prior_ends[index], lit(0))
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_prior_ends[index],
                concat(slice_unredacted(index, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, render_segment), ""),
            slice_unredacted(size(spans), size(characters)),
        )

    ends = array_append(spans["end"], 0)
    return let(
        split(text, ""),
        lambda characters: let(
            exclusive_prefix_max(ends),
            lambda max_prior_ends: redact(characters, max_prior_ends),
        ),
    )
