import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flagfall.llm import queries
from flagfall.llm.anchors import link_fingerprints, replicate_to_anchors
from flagfall.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from flagfall.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    make_documents_df,
    generate_prose,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset({node}) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def all_pairs_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def expected_groups(documents):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    components = all_pairs_components({value for _, value in fingerprints}, 3)
    min_doc_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


def make_fingerprint_df(spark, fingerprints):
    rows = [{"fingerprint": value} for value in fingerprints]
    return create_local_df(spark, rows, {"fingerprint": "bigint"})


def test_groups_match_all_pairs_comparison(spark, corpus):
    expected = Counter(expected_groups(corpus.documents))
    assert count_rows(queries.simhash_groups(spark, corpus.folder)) == expected


@pytest.mark.parametrize(
    "distance, tile_size", [(0, 99), (1, 99), (3, 1024), (3, 6), (6, 16)]
)
def test_anchor_edges_yield_same_components_as_all_pairs(spark, distance, tile_size):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [2] * 300 + [150]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
            fingerprints |= {
                centre - 2**63,
                (centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63,
            }
    edges = link_fingerprints(
        make_fingerprint_df(spark, fingerprints), distance, tile_size
    ).collect()
    assert reference_components(fingerprints, edges) == all_pairs_components(
        fingerprints, distance
    )


def test_block_is_replicated_to_codewords_within_hamming_distance_two(spark):
    fingerprint = 0x1234_5678_9ABC_DEF1
    replicas = replicate_to_anchors(
        make_fingerprint_df(spark, [fingerprint]), 3
    ).collect()
    assert len({replica.anchor for replica in replicas}) == 32
    for replica in replicas:
        codeword, block = divmod(replica.anchor, 2)
        set_bit_positions = [bit + 1 for bit in range(31) if codeword >> bit & 1]
        assert np.bitwise_xor.reduce(set_bit_positions) == 0
        assert (codeword ^ (fingerprint >> 31 * block) % 2**31).bit_count() == (
            1 if replica.is_home else 2
        )


def test_handles_large_groups_of_exact_and_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr("flagfall.operators.joins._HOT_KEYS", 2)
    texts = [generate_prose(1, 80)] * 400 + [
        f"{generate_prose(2, 300)} {generate_prose(n, 4)}" for n in range(300)
    ]
    documents = list(enumerate([*(generate_prose(n, 30) for n in range(100)), *texts]))
    actual = count_rows(
        find_near_duplicate_groups(make_documents_df(spark, documents)),
        "doc_id",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, component_id) for doc_id, _, component_id in expected_groups(documents)
    )


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_deduplication_keeps_one_row_per_group(spark, documents):
    docs = make_documents_df(spark, documents)
    deduplicated_df = drop_near_duplicates(docs)
    docs_with_groups = zip(documents, expected_groups(documents), strict=True)
    expected = {
        document
        for document, (doc_id, _, component_id) in docs_with_groups
        if doc_id == component_id
    }
    assert deduplicated_df.dtypes == docs.dtypes and count_rows(
        deduplicated_df, "doc_id", "text"
    ) == Counter(expected)
