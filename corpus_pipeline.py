"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing the labels and the
benchmark. All stages but the last only filter rows and preserve every input column, regardless of its name.
Every stage processes the full text, treats null text as empty, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import corpus
from tallyhouse.llm.bpe import tokenize
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.reports import with_token_digests
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import build_session, materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a classifier fitted on the labelled documents. Duplicates get the same prediction."""
    return drop_toxic(docs, corpus.fit_corpus_toxicity_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Identical rows are also deduplicated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null ids sort last."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids`, `n_tokens`, and digests of the token ids and their decoded bytes."""
    return with_token_digests(tokenize(docs, corpus.load_tokenizer(spark)))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Intermediate results are materialised as Parquet in the shared scratch directory, so losing an executor
    recomputes at most part of one stage. The caller is responsible for writing the final result.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
