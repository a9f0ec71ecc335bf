import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.reports import near_duplicates
from tallyhouse.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_near_duplicates,
    build_similarity_edges,
)
from tallyhouse.session import create_local_dataframe
from tests.llm.helpers import (
    documents,
    collect_filtered_rows,
    read_rows,
    with_clashing_columns,
)

LONG_TEXT = " ".join(f"w{i}" for i in range(70_000))
EDGE_CASE_ROWS = [
    *(
        (5, None),
        (3, ""),
        (4, " \t\x0b\n"),
        (6, "Two WORDS"),
        (None, "two\r\nwords"),
        (7, "two\u00a0words"),
    ),
    *(
        (8, "É one two three four"),
        (8, "É one two three four"),
        (8, "another text, same id"),
        (None, "no id"),
    ),
    *((10, LONG_TEXT), (9, f"{LONG_TEXT} and a little more")),
]


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def cluster_brute_force(fingerprints):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4]
    )


def test_report_matches_brute_force_clustering(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"])
        for row in read_rows(corpus_dir, "documents")
    }
    components = cluster_brute_force(list(fingerprints.values()))
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_ids[components[fingerprint]])
        for doc_id, fingerprint in sorted(fingerprints.items())
    ]
    assert (
        sorted(row[:3] for row in near_duplicates(spark, corpus_dir).collect())
        == expected
    )
    assert any(len(members) > 1 for members in components.values())


@pytest.mark.parametrize("chunk_size", [1024, 16])
def test_edges_preserve_connected_components_for_dense_fingerprints(
    spark, scattered, chunk_size
):
    rng = Random(chunk_size)
    centre = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        for _ in range(700)
    )
    fingerprints = list({(centre ^ flip_mask) - 2**63 for flip_mask in flip_masks})
    edges = build_similarity_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        chunk_size=chunk_size,
    ).collect()
    assert find_connected_components(fingerprints, edges) == cluster_brute_force(
        fingerprints
    )
    assert len(edges) <= 8 * len(fingerprints)


@pytest.mark.parametrize(
    ("fingerprints", "masks"),
    [(0, 5), (10**6, 5), (10**8, 15), (3 * 10**10, 35), (10**12, 70)],
)
def test_at_least_one_block_mask_matches_at_hamming_distance_four(fingerprints, masks):
    actual_masks = block_masks(fingerprints, 4, 256)
    rng = Random(0)
    assert len(actual_masks) == masks
    for _ in range(3000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in actual_masks)


def test_clusters_edge_case_rows_by_full_text_fingerprint(spark):
    actual = find_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    component_ids = [3, 3, 3, 6, 6, 7, 8, 8, 8, None, 9, 9]
    expected = [
        (doc_id, compute_reference_fingerprint(text), component_id)
        for (doc_id, text), component_id in zip(EDGE_CASE_ROWS, component_ids)
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


def test_keeps_one_row_per_component(spark):
    expected = [EDGE_CASE_ROWS[i] for i in (1, 3, 5, 6, 8, 9, 11)]
    assert collect_filtered_rows(
        drop_near_duplicates, documents(spark, EDGE_CASE_ROWS)
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
