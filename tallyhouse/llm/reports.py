"""Per-operator reports over a corpus directory, with one row per document, page or conversation.

Long outputs are reported as SHA-256 digests so that results can be compared row by row across runs or tools.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions import alias_columns
from tallyhouse.llm import corpus
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.bpe import tokenize
from tallyhouse.llm.chat import (
    TURNS_PER_PART,
    format_chats,
    extract_loss_texts,
    parse_turns,
    find_multipart_conversations,
)
from tallyhouse.llm.columns import sha256
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.license_signatures import CORE_PHRASES, SIGNATURES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.pii import find_pii
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.llm.urls import default_rules, classify_urls


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, corpus.fit_corpus_toxicity_model(spark, documents, data_dir)
    )
    return scored.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is retained."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and decoded bytes."""
    tokenized = tokenize(
        read_table(spark, data_dir, "documents"),
        corpus.load_tokenizer(spark, tokenizer_dir),
    )
    return with_token_digests(tokenized).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the `certain` spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("pii_spans", lambda span: span["certain"])
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        *alias_columns(
            base_sha256=sha256(format_spans(certain_spans)),
            spans=format_spans(col("pii_spans")),
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        *alias_columns(
            n_items=size("item_ids").cast("bigint"),
            items_sha256=sha256(item_ids),
            contaminated=col("n_hit") > 0,
        ),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document. The `base` columns cover core phrases, even if suppressed."""
    core_rules = [
        index
        for index, signature in enumerate(SIGNATURES)
        if signature[:3] in CORE_PHRASES
    ]
    core_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(core_rules)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "n_words"),
        size(core_detections).cast("bigint").alias("n_base"),
        array_min(core_detections["start"]).cast("bigint").alias("first_word"),
        array_max(core_detections["start"]).cast("bigint").alias("last_word"),
        *alias_columns(
            base_labels=format_labels(core_detections["label"]),
            labels=format_labels(concat(core_detections["label"], "licenses")),
        ),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the listed or mined rule that matched."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        corpus.load_url_rules(spark),
        default_rules(spark),
    )


def with_token_digests(tokenized: DataFrame) -> DataFrame:
    """Add `ids_sha256` (a digest of the space-separated decimal ids) and replace `decoded` with `decoded_sha256`."""
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return tokenized.withColumns(
        {"ids_sha256": sha256(ids), "decoded_sha256": sha256("decoded")}
    ).drop("decoded")


def chat_digests(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Format a chat log and hash what a trainer would read: the parsed turns and the text selected by the loss mask.

    Single-part conversations are hashed in the partition that rendered them, so their text is shuffled only once.
    SHA-256 digests cannot be merged, so this check, unlike formatting, collects each multipart conversation into
    a single row.
    """
    is_split = col("is_split")

    def build_partial(texts: Column) -> Column:
        return when(is_split, array_join(texts, "")).otherwise(
            sha256(array_join(texts, ""))
        )

    def finalize_digest(partials_column: str) -> Column:
        return when(is_split, sha256(array_join(partials_column, ""))).otherwise(
            col(partials_column)[0]
        )

    multipart_filter = BloomFilter.of(
        find_multipart_conversations(events, turns_per_part), "conv_id"
    )
    parts = multipart_filter.mark(
        format_chats(events, turns_per_part=turns_per_part), "conv_id", "is_split"
    )
    turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed = parts.withColumns(
        {
            "turns": parse_turns("text"),
            "trained": extract_loss_texts(col("text"), "loss_spans"),
        }
    )
    part_stats = parsed.select(
        *("conv_id", "is_split"),
        *alias_columns(
            n_turns=size("turns"),
            loss_chars=length(array_join("trained", "")),
            chars=length("text"),
        ),
        struct(
            "part",
            *alias_columns(
                turns=build_partial(turns), trained=build_partial(col("trained"))
            ),
        ).alias("piece"),
    )
    conversation_stats = part_stats.groupBy("conv_id", "is_split").agg(
        *alias_columns(
            n_turns=F.sum("n_turns"),
            loss_chars=F.sum("loss_chars"),
            formatted_chars=F.sum("chars"),
        ),
        sort_array(collect_list("piece")).alias("pieces"),
    )
    return conversation_stats.select(
        *("conv_id", "n_turns", finalize_digest("pieces.turns").alias("turns_sha256")),
        *(
            "loss_chars",
            finalize_digest("pieces.trained").alias("loss_sha256"),
            "formatted_chars",
        ),
    )
