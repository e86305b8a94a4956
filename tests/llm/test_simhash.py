import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from labelloop.llm import simhash
from labelloop.llm.components import connected_components
from labelloop.llm.queries import simhash_groups
from labelloop.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

NEAR_DUPLICATES = [(i, f"{prose(i % 4, 300)} {prose(i, i % 3)}") for i in range(40)]


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    set_bit_counts = [
        sum(n for h, n in hash_counts.items() if h >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * set_bit_counts[bit] > len(shingles))


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {bits for _, bits in doc_fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(distinct_fingerprints, 2)
        if (a ^ b).bit_count() <= 2
    ]
    groups = reference_components(distinct_fingerprints, edges)
    for doc_id, bits in doc_fingerprints:
        member_ids = [
            i
            for i, other_bits in doc_fingerprints
            if other_bits in groups[bits] and i is not None
        ]
        yield doc_id, bits, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(2, 2), (2, 4), (1, 8), (3, 4), (0, 2)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(400):
        bits_to_flip = rng.sample(
            [0, 1, 2, 3, 30, 31, 32, 33, 61, 62, 63], rng.randint(1, 3)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    expected_pairs = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = make_dataframe(
        spark, [(signed(bits),) for bits in set(fingerprints)], "fingerprint long"
    )
    pairs_df = find_near_duplicate_pairs(
        fingerprints_df, SimHashConfig(max_distance=distance, segment_bits=segment_bits)
    )
    assert_same_rows(
        pairs_df.collect(),
        [sorted(map(signed, pair), reverse=True) for pair in expected_pairs],
    )


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    chain = zip(nodes[:60], nodes[1:61])
    star = ((nodes[100], leaf) for leaf in nodes[101:200])
    edges = [
        (max(pair), min(pair))
        for pair in (*chain, *star, *zip(nodes[200::2], nodes[201::2]))
    ]
    edges_df = make_dataframe(spark, sorted(edges), "node long, root long")
    expected = [
        (node, min(component))
        for node, component in reference_components(nodes, edges).items()
    ]
    with connected_components(edges_df, task_links=40) as components_df:
        assert_same_rows(
            components_df.collect(),
            [(node, root) for node, root in expected if node != root],
        )


def test_batched_fingerprint_matches_reference(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    assert simhash.fingerprint(prose(1, 100).encode(), 3) == signed(
        reference_fingerprint(prose(1, 100))
    )


def test_groups_match_brute_force(spark):
    rows = (
        NEAR_DUPLICATES
        + EDGE_CASE_ROWS
        + [(50, "Two WORDS"), (51, "two\twords"), (52, "a tie of bits")]
    )
    result = near_duplicate_groups(documents(spark, rows)).collect()
    expected = [
        (i, signed(bits), group_id) for i, bits, group_id in reference_groups(rows)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert (
        len({group_id for *_, group_id in expected})
        < len({bits for _, bits, _ in expected}) - 3
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = (
        NEAR_DUPLICATES
        + NEAR_DUPLICATES[:3]
        + [(60, None), (61, ""), (None, prose("alone", 20))]
    )
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        {(group_id,) for *_, group_id in reference_groups(rows)},
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(sample_dir / "documents.parquet").to_pydict()
    expected = reference_groups(zip(table["doc_id"], table["text"]))
    assert_same_rows(
        simhash_groups(spark, str(sample_dir)).collect(),
        [(i, f"{bits:016x}", group_id) for i, bits, group_id in expected],
    )
