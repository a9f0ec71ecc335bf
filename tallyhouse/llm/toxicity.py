"""Toxicity scoring with a linear classifier over character n-grams.

Binary n-gram features are scaled by their naive Bayes log-count ratios and fed to logistic regression
(Wang and Manning, "Baselines and Bigrams", 2012). Subword features catch inflected and misspelt insults in any
language, and presence, unlike frequency, is not diluted by long non-toxic text.

Texts are scanned in full. Null text is treated as empty and gets the same score as text with no matching features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, log, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.functions import ColumnOrName, alias_columns
from tallyhouse.llm.batches import (
    map_slices,
    configure_workers,
    sanitize_utf8,
    iter_slices,
)
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.session import materialise

THRESHOLD = 0.7
NGRAM_SIZES = (4, 6, 8)
MAX_TRAINING_ROWS = 50_000
MAX_FEATURES = 20_000

# Pseudo-count added to each n-gram's document frequency, split between the classes by their priors. This shrinks
# the ratios of rare n-grams without favouring the minority class.
_SMOOTHING_TEXTS = 50

# An n-gram is selected only if its log-count ratio reaches this minimum and its G statistic is significant (p < 0.05).
# N-grams associated with the clean class are excluded so that harmless words cannot outweigh an insult.
_MIN_LOG_RATIO = 0.3
_MIN_EVIDENCE = 4.0
_L2_PENALTY = 0.02

_SPACE = np.uint32(ord(" "))
_IS_WORD_DELIMITER = np.array(
    [chr(code).isspace() or chr(code) in '.,;:!?"()[]<>|/' for code in range(128)]
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 20
_COUNT_SLICE_BYTES = 1 << 23


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: `ngrams` holds sorted n-gram hashes and `weights` their log-odds contributions when present."""

    sizes: Sequence[int]
    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the text is toxic."""
        return map_slices(sanitize_utf8(text), self._scores, "double")

    def features_in(self, text: str) -> np.ndarray:
        """Return the indices into `ngrams` of the n-grams present in the text, in ascending order."""
        hashes = distinct_ngrams(text, self.sizes)
        indices = np.searchsorted(self.ngrams, hashes)
        indices = indices[indices < len(self.ngrams)]
        return indices[self.ngrams[indices] == hashes[: len(indices)]]

    def _scores(self, texts: pa.Array) -> pa.Array:
        log_odds = self.intercept + np.array(
            [self.weights[self.features_in(text)].sum() for text in texts.to_pylist()]
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    sizes: Sequence[int] = NGRAM_SIZES,
) -> ToxicityModel:
    """Fit a model on the documents joined by id to `labels` (1 for toxic, 0 for clean).

    At most `max_rows` labels are used, sampled by a hash of the id. Rows with a null id or label are ignored.
    Texts are deduplicated and labelled toxic if any duplicate is. If either class is missing, every text scores 0.5.
    """
    configure_workers(documents.sparkSession)
    examples = _sample_training_examples(
        documents.select(id_column, text_column),
        labels.select(id_column, label_column),
        max_rows,
    )
    num_toxic, num_clean = examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not (num_toxic and num_clean):
        return ToxicityModel(sizes, np.empty(0, np.uint32), np.empty(0))

    top_ngrams = (
        _log_count_ratios(examples, num_toxic, num_clean, sizes)
        .orderBy(desc("evidence"), "ngram")
        .limit(max_features)
    )
    vocabulary = top_ngrams.toArrow().sort_by("ngram")
    ratio_model = ToxicityModel(
        sizes,
        vocabulary["ngram"].to_numpy().astype(np.uint32),
        vocabulary["ratio"].to_numpy(),
    )
    if not len(vocabulary):
        return ratio_model

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    vectors = materialise(
        examples.mapInArrow(partial(_scaled_features, ratios=ratio_model), schema)
    )
    # Standardising would undo the scaling, which is meant to penalise discriminative n-grams less.
    lr_model = LogisticRegression(
        regParam=_L2_PENALTY / (num_toxic + num_clean), standardization=False
    ).fit(vectors)
    return ToxicityModel(
        sizes,
        ratio_model.ngrams,
        ratio_model.weights * lr_model.coefficients.toArray(),
        lr_model.intercept,
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    Rows are scored independently, including duplicates, without a shuffle.
    """
    scored = documents.withColumn("score", model.score(text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return documents.where(model.score(text_column) < threshold)


def distinct_ngrams(text: str, sizes: Sequence[int]) -> np.ndarray:
    """Return the sorted, distinct 32-bit hashes of the character n-grams within each lowercased, space-padded word."""
    padded = f" {text.lower()} "
    ngrams = np.empty(0, np.uint32)
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        code_points = np.frombuffer(
            padded[start : start + _CHARACTERS_AT_ONCE + max(sizes)].encode(
                "utf-32-le"
            ),
            "<u4",
        )
        is_word_char = ~_IS_WORD_DELIMITER.take(code_points, mode="clip")
        code_points = np.where(is_word_char, code_points, _SPACE)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        within_word = np.ones(len(code_points) + 1, bool)
        hash_arrays = [ngrams]
        for size in range(1, max(sizes) + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            within_word = (
                within_word[:-1] & is_word_char[size - 2 : -1]
                if size > 2
                else within_word[:-1]
            )
            if size in sizes:
                hash_arrays.append(hashes[within_word])
        ngrams = np.sort(np.concatenate(hash_arrays))
        ngrams = np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
    return ngrams


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return distinct texts for a sample of the labels. `max_rows` bounds the broadcast that avoids a full shuffle."""
    valid_labels = (
        labels.toDF("id", "label")
        .withColumn("label", col("label").cast("int"))
        .where("label in (0, 1)")
    )
    sample = (
        valid_labels.dropna().orderBy(xxhash64("id"), "id", "label").limit(max_rows)
    )
    labelled = (
        texts.toDF("id", "text")
        .join(broadcast(sample), "id")
        .withColumn("text", sanitize_utf8("text"))
    )
    return materialise(
        first_per_key(
            labelled.select("text", "label"), [xxhash64("text")], [desc("label")]
        )
    )


def _log_count_ratios(
    examples: DataFrame, num_toxic: int, num_clean: int, sizes: Sequence[int]
) -> DataFrame:
    """Return each `ngram` associated with the toxic class, with its log-count `ratio` and G statistic (`evidence`)."""
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, sizes=sizes), "ngram bigint, label int, texts bigint"
    )
    counts = partial_counts.groupBy("ngram").agg(
        *alias_columns(
            in_toxic=F.sum(col("texts") * col("label")), in_any=F.sum("texts")
        )
    )
    toxic_freq = col("in_toxic")
    total_freq = col("in_any")
    toxic_prior = num_toxic / (num_toxic + num_clean)

    def compute_g_statistic(toxic_count: Column, texts: Column) -> Column:
        cells = (
            (toxic_count, texts * toxic_prior),
            (texts - toxic_count, texts * (1 - toxic_prior)),
        )
        return 2 * sum(
            when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
            for observed, expected in cells
        )

    smoothed_toxic = toxic_freq + _SMOOTHING_TEXTS * toxic_prior
    smoothed_total = total_freq + _SMOOTHING_TEXTS
    ratio = log(smoothed_toxic / num_toxic) - log(
        (smoothed_total - smoothed_toxic) / num_clean
    )
    g_statistic = compute_g_statistic(toxic_freq, total_freq) + compute_g_statistic(
        num_toxic - toxic_freq, num_toxic + num_clean - total_freq
    )
    ngram_stats = counts.select(
        "ngram", *alias_columns(ratio=ratio, evidence=g_statistic)
    )
    return ngram_stats.where(
        (col("ratio") >= _MIN_LOG_RATIO) & (col("evidence") >= _MIN_EVIDENCE)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch_slice
        for input_batch in batches
        for batch_slice in iter_slices(input_batch, _COUNT_SLICE_BYTES)
    ):
        for label in batch["label"].unique():
            texts = (
                batch["text"]
                .filter(batch["label"].to_numpy() == label.as_py())
                .to_pylist()
            )
            hashes = np.concatenate([distinct_ngrams(text, sizes) for text in texts])
            ngrams, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch(
                {
                    "ngram": ngrams.astype(np.int64),
                    "label": pa.repeat(label, len(ngrams)),
                    "texts": counts,
                }
            )


def _scaled_features(
    batches: Iterator[pa.RecordBatch], ratios: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    sparse_vector_fields = {"type": 0, "size": len(ratios.ngrams)}
    for batch in (
        batch_slice
        for input_batch in batches
        for batch_slice in iter_slices(input_batch)
    ):
        feature_indices = map(ratios.features_in, batch["text"].to_pylist())
        vectors = [
            sparse_vector_fields
            | {"indices": indices.astype(np.int32), "values": ratios.weights[indices]}
            for indices in feature_indices
        ]
        features = pa.array(vectors, to_arrow_type(VectorUDT.sqlType()))
        yield pa.record_batch({"label": batch["label"], "features": features})
