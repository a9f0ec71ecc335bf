import base64
import os
import time
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, corpus
from tallyhouse.llm.bpe import SPLIT_PATTERN, Codec, tokenize
from tallyhouse.llm.reports import token_digests
from tallyhouse.session import create_local_dataframe
from tests.llm.helpers import (
    assert_no_shuffle,
    collect_by_id,
    documents,
    read_rows,
    with_clashing_columns,
)


def rank_file(name=corpus.VOCABULARY_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def build_reference_encoder(content):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=[corpus.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    codec = Codec(rank_file(request.param))
    return lambda text: codec.encode(pa.array([text]))[
        0
    ].as_py(), build_reference_encoder(rank_file(request.param))


def test_report_matches_tiktoken_and_decodes_to_original_text(spark, corpus_dir):
    encode = build_reference_encoder(rank_file())
    report_df = token_digests(spark, corpus_dir)
    expected = {}
    for row in read_rows(corpus_dir, "documents"):
        token_ids = encode(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        )
        expected[row["doc_id"]] = (row["doc_id"], len(token_ids), *digests)
    assert collect_by_id(report_df) == expected


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    text=st.text(st.characters(max_codepoint=0x7FF))
    | st.text("ab the'sing \n\t\x1c\x85.-=01é漢😀", max_size=200)
)
def test_backtracking_encoder_matches_tiktoken(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


@pytest.mark.parametrize("seed", range(20))
def test_encoder_matches_tiktoken_with_random_ranks_and_small_caches(seed, monkeypatch):
    for cache_limit_name in (
        "_REMEMBERED_PIECES",
        "_REMEMBERED_PAIRS",
        "_REMEMBERED_HISTORIES",
    ):
        monkeypatch.setattr(bpe, cache_limit_name, 8)
    # Synthetic vocabulary: a token may outrank its own subtokens, or be unreachable by any merge.
    rng = Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)
    )
    tokens = [bytes([byte]) for byte in range(256)] + list(multibyte_tokens)
    content = b"".join(
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    texts = ["".join(rng.choices("aabc", k=rng.randint(1, 30))) for _ in range(300)]
    assert Codec(content).encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(content), texts)
    )


@pytest.mark.parametrize(
    "signs", ["a", "-", "ab", "etaoinshr", "0123456789", " ", "漢字"]
)
def test_encodes_long_piece_in_linear_time(encoders, signs):
    encode, reference_encode = encoders
    text = "".join(Random(0).choices(signs, k=40_000))
    assert encode(text[:3000]) == reference_encode(text[:3000])
    start_time = time.process_time()
    encode(text)
    assert time.process_time() - start_time < 5


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\x00 naïve 😀\r\n",
        "again",
        "again",
        "very long " * 150_000,
    ]
    encode = build_reference_encoder(rank_file())
    tokenized_df = tokenize(
        with_clashing_columns(documents(spark, texts)), corpus.load_tokenizer(spark)
    )
    assert_no_shuffle(tokenized_df)
    expected = [
        (
            encode(text or ""),
            len(encode(text or "")),
            (text or "").encode(),
            "_round_trip",
        )
        for text in texts
    ]
    assert [
        (row.token_ids, row.n_tokens, row.decoded, row["_round_trip"])
        for row in tokenized_df.collect()
    ] == expected
    assert tokenize(documents(spark, []), corpus.load_tokenizer(spark)).collect() == []


def test_standalone_encode_and_decode(spark):
    tokenizer = corpus.load_tokenizer(spark)
    ids_df = create_local_dataframe(
        spark, zip([[15496, 995], [], None, [0, 10**6], [-1], [None]]), "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"Hello world",
        b"",
        b"",
        None,
        None,
        None,
    ]
    assert documents(spark, ["Hello world"]).select(tokenizer.encode("text")).first()[
        0
    ] == [15496, 995]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Codec(b"YQ== 0\n")
