import hashlib
import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from courseloom.llm.bloom import build_bloom_filter
from courseloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from courseloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicates,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    split_words,
)
from tests.support import create_df


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def cluster_fingerprints(fingerprints: set[int], max_distance: int) -> dict:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def compute_simhash(text: str | None, shingle_size: int) -> int:
    words = split_words(text)
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    all_bits = "".join(bit_strings)
    return sum(
        1 << 63 - bit_index
        for bit_index in range(64)
        if 2 * all_bits[bit_index::64].count("1") > len(bit_strings)
    )


@pytest.mark.parametrize("at_least", [1, 2])
def test_sharded_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, at_least
):
    df = (
        spark.range(20_000)
        .union(spark.range(1000))
        .union(spark.range(10_000).select(F.lit(7)))
    )
    might_contain = build_bloom_filter(
        df, F.xxhash64("id"), at_least, shard_bits=1 << 15
    ).may_hold(F.xxhash64("id"))
    matched_ids = {row.id for row in spark.range(40_000).where(might_contain).collect()}
    member_ids = set(range(20_000 if at_least == 1 else 1000))
    assert member_ids <= matched_ids and len(matched_ids - member_ids) < 400


def test_exact_duplicates_match_group_by_text(spark):
    rows = make_edge_case_rows() + make_document_rows(
        ["hot"] * 300
        + [generate_text(i % 450, 9) for i in range(600)]
        + ["Hot", "hot "]
    )
    docs_df = create_documents_df(spark, rows)
    ids_by_text = {}
    for doc_id, text, *_ in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)

    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    assert collect_sorted_tuples(exact_duplicates(docs_df), "*") == sort_rows(expected)

    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "winner") == sort_rows(
        (row[0], "extra") for row in expected if row[3]
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_edges_yield_same_components_as_all_pairs(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(2**63), 2**63 - 1]
    for _ in range(150):
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
        )
        fingerprints.append((flipped + 2**63) % 2**64 - 2**63)
    edges = collect_sorted_tuples(
        find_hamming_edges(
            create_df(spark, zip(set(fingerprints)), "fingerprint long"), distance
        ),
        "*",
    )
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        set(fingerprints), distance
    )


@pytest.mark.parametrize("size", [1, 3])
def test_near_duplicates_match_brute_force(spark, size):
    words = generate_text(9, 900).split()
    edited_texts = []
    for step in range(60):
        words[step * 13] = f"edit{step}"
        edited_texts.append(" ".join(words))
    rows = make_edge_case_rows() + make_document_rows(
        edited_texts + [generate_text(7, 40), generate_text(7, 40).upper()] * 30
    )
    docs_df = create_documents_df(spark, rows)
    fingerprints = [(row[0], compute_simhash(row[1], size)) for row in rows]
    clusters = cluster_fingerprints({value for _, value in fingerprints}, 2)
    min_id_by_cluster = {
        cluster: min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in cluster and doc_id is not None
            ),
            default=None,
        )
        for cluster in clusters.values()
    }
    assert max(map(len, min_id_by_cluster)) > 2

    expected = (
        (doc_id, f"{value:016x}", min_id_by_cluster[clusters[value]])
        for doc_id, value in fingerprints
    )
    assert collect_sorted_tuples(near_duplicates(docs_df, size), "*") == sort_rows(
        expected
    )
    deduped_df = drop_near_duplicates(docs_df, size)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        zip(min_id_by_cluster.values())
    )


@pytest.mark.parametrize(
    "operator",
    [exact_duplicates, drop_exact_duplicates, near_duplicates, drop_near_duplicates],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []
