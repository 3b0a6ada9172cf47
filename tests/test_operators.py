"""Tests for the generic operators on skewed data spread across many partitions."""

import random
import re
import statistics
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courseloom.operators import similarity
from courseloom.operators.distances import compute_shortest_paths
from courseloom.operators.graphs import connected_components
from courseloom.operators.keyed import latest_per_key, lookup_join, upsert
from courseloom.operators.sequences import Sequences, exact_medians
from courseloom.sources import files
from courseloom.sources.scratch import new_folder
from tests.support import (
    assert_same_rows,
    find_exchanges_with_column,
    get_final_plan,
    create_df,
    collect_as_dict,
    get_physical_plan,
)


def test_lookup_join_splits_skewed_key_when_joined_to_own_aggregate(
    spark, as_if_large, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    joined_df = lookup_join(
        df.withColumn("noise", F.xxhash64("id")), df.groupBy("key").count(), "key"
    )
    totals_df = joined_df.agg(F.count("*"), F.max("count"), F.max("noise"))
    assert "skew=true" in get_final_plan(totals_df)
    assert totals_df.first()[:2] == (90_000, 30_000)


def test_inner_lookup_join_does_not_broadcast_left_side_despite_small_size_estimate(
    spark,
):
    df = spark.range(1).select(
        F.explode(F.array(F.lit(None), F.lit(-1), F.col("id") + 1)).alias("key")
    )
    joined_df = lookup_join(
        df,
        spark.range(1000).select(F.col("id").alias("key"), F.lit("detail")),
        "key",
        "inner",
    )
    assert joined_df.collect() == [(1, "detail")]
    assert "BuildRight" in get_final_plan(joined_df)


def test_upsert_applies_entire_latest_row_including_nulls(spark):
    schema = "key string, time int, value string"
    target_df = create_df(spark, [("a", 0, "stored"), ("b", 0, "kept")], schema)
    updates_df = create_df(
        spark,
        [("a", 2, None), ("a", 1, "older"), ("c", 1, "new"), ("c", 1, "new")],
        schema,
    )
    result_df = upsert(target_df, latest_per_key(updates_df, "key", ["time"]), "key")
    assert sorted(result_df.collect()) == [
        ("a", 2, None),
        ("b", 0, "kept"),
        ("c", 1, "new"),
    ]


@pytest.fixture
def skewed_rows(spark):
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefgh"], [16, 8, *[1] * 8], k=2000)
    return create_df(
        spark,
        ((key, n, rng.randrange(50)) for n, key in enumerate(keys)),
        "key string, n int, value int",
    )


@pytest.mark.parametrize(
    "kept",
    ["true", "n NOT BETWEEN 200 AND 1700"],
    ids=["all rows", "whole slices filtered out"],
)
def test_sequences_match_native_window_functions(skewed_rows, as_if_large, kept):
    sequences = Sequences.of(skewed_rows, ["key"], ["n"]).where(
        F.expr(kept), keep=skewed_rows.columns
    )
    window = Window.partitionBy("key").orderBy("n")
    expected_columns = {
        "previous": F.lag(F.struct("value")).over(window),
        "following": F.lead(F.struct("n")).over(window),
        "running_total": F.sum("value").over(window),
    }
    annotated_df = sequences.annotate(["value"], ["n"], F.col("value")).rows
    assert_same_rows(
        annotated_df, skewed_rows.where(kept).withColumns(expected_columns)
    )


def test_sequences_split_skewed_key_across_partitions(skewed_rows, as_if_large):
    partition_sizes_df = (
        Sequences.of(skewed_rows, ["key"], ["n"]).sliced.groupBy("_slice").count()
    )
    assert max(collect_as_dict(partition_sizes_df, "_slice", "count").values()) < 400


def test_exact_medians(skewed_rows, as_if_large):
    values_by_key = defaultdict(list)
    for key, _, value in skewed_rows.collect():
        values_by_key[key].append(value)
    medians_df = exact_medians(
        skewed_rows.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    assert collect_as_dict(medians_df, "key", "median") == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_connected_components_of_long_chain_large_clique_and_cycle(spark, as_if_large):
    chain, clique, cycle = (
        [f"{prefix}{n:04d}" for n in range(size)]
        for prefix, size in [("a", 600), ("b", 1000), ("c", 9)]
    )
    edges = [*pairwise(chain), *pairwise(cycle + cycle[:1])]
    memberships = [(node, f"link {n}") for n, edge in enumerate(edges) for node in edge]
    memberships += [(node, "crowd") for node in clique] + [("alone", "own")] * 2

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, memberships, "node string, tie string")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [chain, clique, cycle]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(
    ("length", "edges_per_part"),
    [(5000, 10_000), (150, 100)],
    ids=["deep", "across parts"],
)
def test_shortest_paths_have_no_depth_limit_and_break_ties_by_smallest_origin(
    spark, as_if_large, length, edges_per_part
):
    chain = ["b", *(f"page {n:04d}" for n in range(1, length))]
    edges = [
        *pairwise(chain),
        *pairwise(reversed(chain)),
        (chain[-1], chain[2]),
        ("lost", "b"),
        (chain[3], chain[3]),
    ]
    edges += [("a", "shared"), ("b", "shared"), ("a", "detour"), ("detour", chain[1])]
    # The path through "zigzag" is shorter, but it spans two tasks and is discovered later.
    edges += [("detour", "dale"), ("dale", "end"), ("a", "zigzag"), ("zigzag", "end")]
    origins_df = create_df(spark, [("a",), ("b",)], "node string")
    paths_df = compute_shortest_paths(
        origins_df,
        create_df(spark, edges, "node string, target string"),
        edges_per_part,
    )
    expected = [("a", 0, "a"), ("shared", 1, "a"), ("detour", 1, "a")]
    expected += [("dale", 2, "a"), ("zigzag", 1, "a"), ("end", 2, "a")]
    expected += [(node, depth, "b") for depth, node in enumerate(chain)]
    assert sorted(paths_df.collect()) == sorted(expected)


def test_cross_site_traversal_scans_one_partition_per_iteration_and_cleans_up_temp_files(
    spark, written_plans
):
    chain = [f"{site}/{n:03d}" for site in "bdac" for n in range(100)]
    scratch_dir = new_folder(spark, "any").rpartition("/")[0]
    entries_before = files.list_names(spark, scratch_dir)
    origins_df = create_df(
        spark, [("whole", chain[0]), ("nearly", chain[1])], "walk string, node string"
    )
    paths_df = compute_shortest_paths(
        origins_df,
        create_df(spark, pairwise(chain), "node string, target string"),
        edges_per_part=150,
    )

    assert collect_as_dict(
        paths_df.groupBy("walk").max("depth"), "walk", "max(depth)"
    ) == {"whole": 399, "nearly": 398}
    iteration_plans = [
        plan.toString() for plan in written_plans if "MapInArrow" in plan.toString()
    ]
    assert len(iteration_plans) > 4 and all(
        len(set(re.findall(r"part#\d+ = (\d+)", plan))) == 1 for plan in iteration_plans
    )
    assert len(files.list_names(spark, scratch_dir)) == len(entries_before) + 1


def jaccard_similarity(left_text: str, right_text: str) -> float:
    left, right = (
        {text[start : start + 3] for start in range(len(text) - 2)}
        for text in (left_text, right_text)
    )
    return len(left & right) / len(left | right)


@pytest.fixture(scope="module")
def best_similarities() -> dict[str, float]:
    """Generate clusters of similar texts and map each text to its exact nearest-neighbour similarity."""
    rng = random.Random(3)
    subjects = [
        "LAW",
        "ÉCONOMIE 😀",
        "MECHANICAL ENGINEERING",
        "DATA SCIENCE",
        "INTERNATIONAL RELATIONS",
    ]
    texts = {
        " AND ".join(rng.sample(subjects, 2)) + "".join(rng.choices("XYZ Q", k=n % 14))
        for n in range(400)
    }
    # The first two have the same trigrams, and the last two have a similarity of exactly 0.7.
    texts |= {"AAA", "AAAA", "ABC", "abcdefghi", "abcdefghijkl"}
    best_scores = defaultdict(float)
    for left, right in combinations(texts, 2):
        score = jaccard_similarity(left, right)
        best_scores[left], best_scores[right] = max(best_scores[left], score), max(
            best_scores[right], score
        )
    return best_scores


def test_nearest_texts_has_high_recall(spark, best_similarities):
    actual = similarity.nearest_texts(
        create_df(spark, zip(best_similarities), "text string"), 0.7
    ).collect()
    assert all(
        neighbour != text and score == jaccard_similarity(text, neighbour) >= 0.7
        for text, neighbour, score in actual
    )
    within_tolerance = {
        text for text, _, score in actual if score >= best_similarities[text] - 0.05
    }
    assert within_tolerance >= {"AAA", "AAAA", "abcdefghi", "abcdefghijkl"}
    assert len(within_tolerance) >= 0.95 * sum(
        best_score >= 0.7 for best_score in best_similarities.values()
    )


@pytest.mark.parametrize("size", [500, 5000])
def test_candidate_pairs_scale_linearly_with_cluster_size(spark, size):
    cluster_df = spark.range(size).selectExpr(
        "concat('MASTER OF MECHANICAL ENGINEERING ', id) AS text"
    )
    assert (
        size
        <= similarity.candidate_pairs(cluster_df).count()
        <= similarity.BANDS * size
    )


def test_lsh_bands_shuffle_once_and_preserve_pairs_across_partitions(
    spark, as_if_large, settings, written_plans
):
    cluster_df = spark.range(300).selectExpr(
        "concat('MASTER OF MECHANICAL ENGINEERING ', id) AS text"
    )
    partitioned_pairs_df = similarity.candidate_pairs(cluster_df, bands=2)
    assert (
        len(
            set(
                find_exchanges_with_column(
                    "bucket", *written_plans, get_physical_plan(partitioned_pairs_df)
                )
            )
        )
        == 2
    )
    assert (
        len(
            find_exchanges_with_column(
                "border", get_physical_plan(partitioned_pairs_df)
            )
        )
        == 1
    )
    settings({"spark.sql.shuffle.partitions": "1"})
    assert_same_rows(
        partitioned_pairs_df, similarity.candidate_pairs(cluster_df, bands=2)
    )


def test_similarity_uses_distinct_code_point_trigrams(spark):
    texts = ["AAAAAAB", "AAAB", "LAW 😀 ART", "LAW 😀 ARTS", "É\nÉ\nÉ\nX", "É\nÉ\nÉ"]
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
    }
    actual = similarity.nearest_texts(
        create_df(spark, zip(texts), "text string"), 0.5
    ).collect()
    assert sorted(row.text for row in actual) == sorted(texts)
    for text, neighbour, score in actual:
        assert score == len(trigrams[text] & trigrams[neighbour]) / len(
            trigrams[text] | trigrams[neighbour]
        )
