import os
import zlib
from collections import Counter
from functools import partial
from random import Random

import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.examples.prose import generate_filler_text
from tallyhouse.llm.reports import toxicity_scores
from tallyhouse.llm.toxicity import (
    distinct_ngrams,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tallyhouse.session import create_local_dataframe
from tests.llm.helpers import (
    assert_no_shuffle,
    collect_by_id,
    documents,
    collect_filtered_rows,
    read_rows,
    with_clashing_columns,
)

# Insults made up for the test.
TOXIC_WORDS = ("grumblewit", "snarkface")


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [
        f"{generate_filler_text(rng, 5, 40)} {rng.choice(TOXIC_WORDS) * (i % 4 == 0)}"
        for i in range(300)
    ]
    duplicates = [(1000 + i, "a harbour grumblewit zeppelin") for i in range(300)]
    label_rows = [(i, int(i % 4 == 0)) for i in range(300)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, None, *duplicates, (None, "no id")])
    )
    return train_toxicity_model(
        docs_df,
        labels(
            spark, [*label_rows, (300, 0), (300, 0), (None, 1), (5, None), (9999, 1)]
        ),
    )


def test_precision_and_recall_on_held_out_documents(spark, tables_root):
    corpus_dir = os.path.join(tables_root, "sf0.1")
    scores = collect_by_id(toxicity_scores(spark, corpus_dir))
    assert len(scores) == len(read_rows(corpus_dir, "documents"))
    for row in scores.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)

    labelled_scores = [
        (label["toxic"], scores[label["doc_id"]])
        for label in read_rows(corpus_dir, "labels")
    ]
    confusion_matrix = Counter(
        (toxic, row.predicted) for toxic, row in labelled_scores if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )


def test_detects_toxic_words_regardless_of_case_inflection_or_position(spark, model):
    clean_text = generate_filler_text(Random(1), 250_000, 250_000)
    clean_rows = [
        (0, None),
        (1, ""),
        (2, clean_text),
        (None, "a quiet morning"),
        (3, "zeppelin"),
        (3, "zeppelin"),
    ]
    toxic_rows = [(4, "You GRUMBLEWITS!"), (5, f"{clean_text} snarkface")]
    assert collect_filtered_rows(
        partial(drop_toxic, model=model), documents(spark, clean_rows + toxic_rows)
    ) == Counter(clean_rows)


def test_scoring_overwrites_output_columns_without_shuffle(spark, model):
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, ["snarkface", None])), model
    )
    assert [(row.predicted, row.score >= 0.7) for row in scored_df.collect()] == [
        (1, True),
        (0, False),
    ]
    assert_no_shuffle(scored_df.filter("predicted = 1"))


@pytest.mark.parametrize("marks", [[], [(0, 1), (1, 1)], [(0, 0), (1, 1)]])
def test_insufficient_labels_produce_neutral_scores(spark, marks):
    docs_df = documents(spark, ["one text", "another"])
    assert [
        row.score
        for row in score_toxicity(
            docs_df, train_toxicity_model(docs_df, labels(spark, marks))
        ).collect()
    ] == [0.5] * 2


def test_ngrams_respect_word_boundaries_and_are_independent_of_chunk_size(monkeypatch):
    text = "Über-wort, x\ny z.  " + generate_filler_text(Random(2), 50, 50)
    padded = " " + text.lower().translate(str.maketrans(",.\n", "   ")) + " "
    ngrams = {
        padded[start : start + size]
        for size in (4, 6)
        for start in range(len(padded) - size + 1)
    }
    unchunked_ngrams = distinct_ngrams(text, (4, 6)).tolist()
    assert len(unchunked_ngrams) == sum(" " not in ngram[1:-1] for ngram in ngrams)
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", 7)
    assert distinct_ngrams(text, (4, 6)).tolist() == unchunked_ngrams
