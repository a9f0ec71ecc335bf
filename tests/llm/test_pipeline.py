from collections import Counter
from hashlib import sha256
from random import Random

import pytest

import corpus_pipeline
from tallyhouse.llm.examples.prose import generate_filler_text
from tallyhouse.session import create_local_dataframe, materialise
from tests.llm.helpers import documents, with_clashing_columns

BENCHMARK_QUESTION = (
    "which of these seven rivers runs through more capitals than any other"
)

# "grumblewit" is an insult made up for the test.
TOXIC_WORD = "grumblewit"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory and the IDs each filtering stage should drop."""
    rng = Random(0)
    input_dir = tmp_path_factory.mktemp("corpus")
    toxic_ids = range(0, 300, 5)
    texts = [
        f"{generate_filler_text(rng, 30, 60)} {TOXIC_WORD * (doc_id in toxic_ids)}"
        for doc_id in range(300)
    ]
    long_text = generate_filler_text(rng, 5000, 5000)
    extra_rows = [
        (300, texts[1]),
        (301, texts[2].upper()),
        (302, long_text),
        (303, f"{long_text} end"),
    ]
    extra_rows += [
        (304, f"{generate_filler_text(rng, 50, 50)} {BENCHMARK_QUESTION}?"),
        (305, None),
        (306, ""),
        (3, texts[3]),
        (None, "no id"),
    ]
    with_clashing_columns(documents(spark, texts + extra_rows)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(250)]
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir), [list(toxic_ids), [1, 3, 305], [301, 303], [304]]


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_drops_exactly_the_expected_rows(spark, planted):
    input_dir, dropped_ids_by_stage = planted
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for (name, run_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        filtered_df = materialise(run_stage(spark, docs_df, input_dir))
        assert filtered_df.dtypes == docs_df.dtypes and ids(filtered_df) == ids(
            docs_df
        ) - Counter(dropped_ids), name
        docs_df = filtered_df


def test_full_pipeline_tokenizes_remaining_documents(spark, planted):
    input_dir, dropped_ids_by_stage = planted
    encoded_rows = corpus_pipeline.run(spark, input_dir).collect()
    assert len(encoded_rows) == 309 - sum(map(len, dropped_ids_by_stage))
    for row in encoded_rows:
        assert row.decoded_sha256 == sha256(
            (row.text or "").encode()
        ).hexdigest() and row.n_tokens == len(row.token_ids)


def test_each_stage_handles_empty_input(spark, planted):
    for name, run_stage in corpus_pipeline.STAGES:
        assert (
            run_stage(spark, materialise(documents(spark, [])), planted[0]).collect()
            == []
        ), name
