"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The forest is fitted on a bounded sample and broadcast. Each row is indexed by its leaves, and each query selects
leaves to probe from the forest's priority queue. Both sides are then cogrouped by leaf into tiles of bounded size,
where the candidates are reranked exactly. Skewed leaves are split into more tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.llm.batches import PerWorker, flat_values, mix64, pack_by_shard
from courseloom.llm.forest import RandomProjectionForest
from courseloom.llm.frames import bounded_sample
from courseloom.operators.keyed import lookup_join
from courseloom.sources.scratch import materialise, materialise_and_count

TILE_ROWS = 1024
# Caps the broadcast forest at 4 MB per tree. Beyond a quarter of a billion rows, the leaf size grows instead.
MAX_TREE_DEPTH = 20

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PACKED_MATCHES_SCHEMA = "shard long, matches binary"
_MATCH_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)
_QUERIES_PER_SHARD = 256


@dataclass(frozen=True)
class SearchSettings:
    trees: int = 8
    leaf_size: int = 256
    # Size of the sample used to fit the forest, in vector components (rows times dimensions).
    sample_values: int = 1 << 22
    # Number of queries sampled to estimate the leaf visits needed to reach `recall` against brute force.
    trial_queries: int = 200
    recall: float = 0.96
    seed: int = 0


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate top `k` rows by inner product, excluding rows with the query's own id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Returns `query_id`, one-based `rank`,
    `vec_id`, and `score`, the inner product in double precision. Ties go to the smaller id.

    A vector is skipped if it or its id is null, if it is all zeros, has a null or non-finite component, or differs
    from the most common dimension in `rows`. Rows are deduplicated, and different queries with the same id share
    one result list. The result is empty if either input is empty.
    """
    spark = rows.sparkSession
    rows = _filter_valid_vectors(rows)
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    )
    dimension_stats = rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("rows"), F.max(norm)
    )
    dimensions, _, max_norm = dimension_stats.orderBy(
        F.desc("rows"), "size"
    ).first() or (0, 0, 0)

    rows, n_rows = materialise_and_count(
        rows.where(F.size("embedding") == dimensions).distinct()
    )
    queries, n_queries = materialise_and_count(
        _filter_valid_vectors(queries)
        .where(F.size("embedding") == dimensions)
        .distinct()
    )
    if not n_queries:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    sample = bounded_sample(
        rows, max(1, settings.sample_values // dimensions), n_rows
    ).toArrow()
    depth = min(
        max(1, math.ceil(math.log2(n_rows / settings.leaf_size))), MAX_TREE_DEPTH
    )
    forest = RandomProjectionForest.fit(
        _embedding_matrix(sample), max_norm, settings.trees, depth, settings.seed
    )
    shared_forest = PerWorker(spark, lambda: forest)
    index = _with_leaves(rows, partial(_index_leaves, shared_forest))

    trial_queries = bounded_sample(queries, settings.trial_queries, n_queries).toArrow()
    visits = _estimate_leaf_visits(forest, index, trial_queries, k, settings.recall)
    probes = _with_leaves(queries, partial(_query_leaves, shared_forest, visits))
    n_shards = math.ceil(n_queries / _QUERIES_PER_SHARD)
    results = materialise(_merge_top_k(_rerank_tiles(index, probes, k, n_shards), k))

    # Retry queries that have too few results with more leaves, until they have enough or have visited every leaf.
    while visits < forest.thresholds.size:
        completed_ids = results.where(F.col("rank") == min(k, n_rows - 1)).select(
            F.col("query_id").alias("vec_id")
        )
        pending_queries, n_pending = materialise_and_count(
            queries.join(completed_ids, "vec_id", "left_anti")
        )
        if not n_pending:
            break
        visits *= 4
        retry_matches = _rerank_tiles(
            index,
            _with_leaves(
                pending_queries, partial(_query_leaves, shared_forest, visits)
            ),
            k,
            n_shards,
        )
        completed_results = results.join(
            pending_queries.select(F.col("vec_id").alias("query_id")),
            "query_id",
            "left_anti",
        )
        results = materialise(
            completed_results.unionByName(_merge_top_k(retry_matches, k))
        )
    return results


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _with_leaves(vectors: DataFrame, find_leaves: partial) -> DataFrame:
    @F.arrow_udf("array<long>")
    def find_leaves_udf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            find_leaves(_embedding_matrix(pa.table({"embedding": embeddings}))),
            pa.list_(pa.int64()),
        )

    return materialise(vectors.withColumn("leaves", find_leaves_udf("embedding")))


def _index_leaves(forest: PerWorker, rows: np.ndarray) -> list[np.ndarray]:
    return list(forest.get().leaves_of(rows))


def _query_leaves(
    forest: PerWorker, visits: int, queries: np.ndarray
) -> list[np.ndarray]:
    return [
        np.fromiter(islice(forest.get().search(query), visits), np.int64)
        for query in queries
    ]


def _estimate_leaf_visits(
    forest: RandomProjectionForest,
    index: DataFrame,
    trial_queries: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Return the number of leaves each trial query must visit for the sample to reach the target `recall`."""
    exact_matches = index.drop("leaves").mapInArrow(
        partial(_brute_force, trial_queries, k), _PACKED_MATCHES_SCHEMA
    )
    # Safe to broadcast and collect: at most k rows per trial query.
    ground_truth = (
        index.join(F.broadcast(_merge_top_k(exact_matches, k)), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("leaves"))
    )
    neighbours_by_visit: dict[tuple[int, int], set] = {}
    for query_id, vec_id, leaves in ground_truth.collect():
        for leaf in leaves:
            neighbours_by_visit.setdefault((query_id, leaf), set()).add(
                (query_id, vec_id)
            )

    target_hits = recall * len(set().union(*neighbours_by_visit.values()))
    hits = set()
    query_ids = trial_queries["vec_id"].to_pylist()
    for visits, leaves in enumerate(
        zip(*map(forest.search, _embedding_matrix(trial_queries))), 1
    ):
        hits.update(
            *(neighbours_by_visit.get(visit, ()) for visit in zip(query_ids, leaves))
        )
        if len(hits) >= target_hits:
            break
    return visits


def _brute_force(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    top_k = np.empty(0, _MATCH_DTYPE)
    for batch in filter(len, batches):
        top_k = _top_k_per_query(
            np.concatenate([top_k, _rerank(pa.table(batch), queries, k)]), k
        )
    yield _pack_matches(top_k, len(queries))


def _rerank_tiles(
    index: DataFrame, probes: DataFrame, k: int, n_shards: int
) -> DataFrame:
    """Split each leaf's rows and queries into blocks, and score every row block against every query block."""
    leaf_rows, leaf_queries = (
        df.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
        for df in (index, probes)
    )
    n_blocks = F.ceil(F.count("*") / TILE_ROWS)
    row_blocks = leaf_rows.groupBy("leaf").agg(n_blocks.alias("row_blocks"))
    grid = materialise(
        row_blocks.join(
            leaf_queries.groupBy("leaf").agg(n_blocks.alias("query_blocks")), "leaf"
        )
    )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def group_by_tile(df: DataFrame, row_block: Column, query_block: Column):
        tiled = lookup_join(df, grid, "leaf", "inner").select(
            *df.columns, row_block.alias("i"), query_block.alias("j")
        )
        return tiled.groupBy("leaf", "i", "j")

    def rerank(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.table(_pack_matches(_rerank(rows, queries, k), n_shards))

    row_tiles = group_by_tile(
        leaf_rows, hash_to_block("row_blocks"), explode_blocks("query_blocks")
    )
    return row_tiles.cogroup(
        group_by_tile(
            leaf_queries, explode_blocks("row_blocks"), hash_to_block("query_blocks")
        )
    ).applyInArrow(rerank, _PACKED_MATCHES_SCHEMA)


def _rerank(rows: pa.Table, queries: pa.Table, k: int) -> np.ndarray:
    """Return each query's top `k` matches among `rows`.

    Rounding error in a matrix product varies between cells, so the product is only used to select candidates.
    Their scores are then summed in a fixed order, so identical vectors get identical scores in any tile.
    """
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    rows = _embedding_matrix(rows)
    queries = _embedding_matrix(queries)
    ids_differ = query_ids[:, None] != row_ids
    approx_scores = np.where(ids_differ, queries @ rows.T, -np.inf)
    kth = -min(k, len(rows))
    tolerance = 1e-12 * (np.abs(queries) @ np.abs(rows).max(axis=0))
    query_idx, row_idx = np.nonzero(
        ids_differ
        & (
            approx_scores
            >= (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
        )
    )

    scores = np.zeros(len(query_idx))
    for query_values, row_values in zip(queries.T.copy(), rows.T.copy()):
        scores += query_values[query_idx] * row_values[row_idx]
    matches = np.rec.fromarrays(
        [query_ids[query_idx], row_ids[row_idx], scores], dtype=_MATCH_DTYPE
    ).view(_MATCH_DTYPE, np.ndarray)
    return _top_k_per_query(matches, k) if len(matches) > k * len(queries) else matches


def _merge_top_k(packed_matches: DataFrame, k: int) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = np.empty(0, _MATCH_DTYPE)
        for batch in batches:
            top_k = _top_k_per_query(
                np.concatenate([top_k, flat_values(batch["matches"], _MATCH_DTYPE)]), k
            )
        query_id, vec_id, score = (top_k[name].copy() for name in _MATCH_DTYPE.names)
        yield pa.record_batch(
            {
                "query_id": query_id,
                "rank": _ranks(top_k),
                "vec_id": vec_id,
                "score": score,
            }
        )

    return packed_matches.groupBy("shard").applyInArrow(merge, _RESULT_SCHEMA)


def _top_k_per_query(matches: np.ndarray, k: int) -> np.ndarray:
    matches = matches[
        np.lexsort((matches["vec_id"], -matches["score"], matches["query_id"]))
    ]
    matches = np.delete(matches, np.flatnonzero(matches[1:] == matches[:-1]))
    return matches[_ranks(matches) <= k]


def _ranks(matches: np.ndarray) -> np.ndarray:
    query_ids = matches["query_id"].copy()
    return (np.arange(len(matches)) - np.searchsorted(query_ids, query_ids) + 1).astype(
        np.int32
    )


def _pack_matches(matches: np.ndarray, n_shards: int) -> pa.RecordBatch:
    shard_ids = mix64(matches["query_id"].astype(np.uint64)) % n_shards
    order = np.argsort(shard_ids, kind="stable")
    return pack_by_shard(shard_ids[order], matches=matches[order])


def _embedding_matrix(vectors: pa.Table) -> np.ndarray:
    return (
        vectors["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(np.float64)
    )
