"""Load the tables, models and settings used by corpus jobs.

A corpus directory contains these Parquet tables: `documents` (doc_id, text and more), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.toxicity import ToxicityModel, train_toxicity_model
from tallyhouse.llm.urls import ALLOW, BLOCK, LISTED_RULE_SCHEMA
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.files import escape_glob

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Flag the third of documents held out from training. Any tool can reproduce the split from `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_corpus_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in `data_dir`, excluding the holdout set."""
    return train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load `VOCABULARY_FILE` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Tokenizer.from_file(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def load_url_rules(spark: SparkSession) -> DataFrame:
    return create_local_dataframe(spark, URL_RULES, LISTED_RULE_SCHEMA)
