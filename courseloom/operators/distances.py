"""Distributed shortest paths for graphs too large for a single machine.

Edges are range-partitioned once by node name, which co-locates a site's pages. Each task traverses a partition
and sends candidate paths (`is_offer` rows) to nodes in other partitions. A chain of a thousand result pages
therefore takes one iteration, and each iteration reads and writes only the partitions that received candidates.
"""

import math
import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courseloom.operators.keyed import isin_integers, union_all
from courseloom.sources.scratch import ScratchTable, materialise

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds one partition's edges in memory.
EDGES_PER_PARTITION = 250_000

_PATHS_SCHEMA = pa.schema(
    {
        "part": "int32",
        "walk": "string",
        "node": "string",
        "depth": "int32",
        "origin": "string",
        "is_offer": "bool",
    }
)
_PART, _WALK = itemgetter(0), itemgetter(1)


def compute_shortest_paths(
    origins_df: DataFrame,
    edges_df: DataFrame,
    edges_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute shortest paths from the `node`s in `origins_df` along `node` -> `target` edges, with no depth limit.

    Returns each reachable `node` with its `depth` and nearest `origin`, breaking ties by the smallest origin.
    If `origins_df` has a non-null string column `walk`, each value is searched independently and included in
    the result.
    """
    walk_cols = ["walk"] if "walk" in origins_df.columns else []
    seeds_df = origins_df.selectExpr(
        *walk_cols or ["'' AS walk"],
        "node",
        "0 AS depth",
        "node AS origin",
        "true AS is_offer",
    )
    graph, borders, active_parts = _partition_graph(seeds_df, edges_df, edges_per_part)
    candidates_df = graph.rows.where("is_offer")
    parts_by_table: dict[ScratchTable, set[int]] = {}

    while active_parts:
        input_dfs = [
            graph.rows.where(
                F.col("target").isNotNull() & isin_integers("part", active_parts)
            ),
            candidates_df,
        ]
        input_dfs += [
            _get_settled_paths(table, parts & active_parts)
            for table, parts in parts_by_table.items()
            if parts & active_parts
        ]
        sorted_df = (
            union_all(input_dfs, fill_missing=True)
            .repartition("part")
            .sortWithinPartitions("part", "walk")
        )
        updated_paths_df = sorted_df.mapInArrow(
            partial(_search_partitions, borders), from_arrow_schema(_PATHS_SCHEMA)
        )
        observation = Observation()
        latest_table = ScratchTable(
            updated_paths_df.observe(
                observation,
                F.collect_set(F.expr("if(is_offer, part, NULL)")).alias("to"),
            )
        )

        for table in list(parts_by_table):
            parts_by_table[table] -= active_parts
            if not parts_by_table[table]:
                del parts_by_table[table]
                table.remove()
        parts_by_table[latest_table], candidates_df, active_parts = (
            active_parts,
            latest_table.rows.where("is_offer"),
            set(observation.get["to"]),
        )

    paths_df = union_all(
        [
            graph.rows.limit(0),
            *map(_get_settled_paths, parts_by_table, parts_by_table.values()),
        ],
        fill_missing=True,
    )
    result_df = materialise(paths_df.select(*walk_cols, "node", "depth", "origin"))
    for table in (graph, *parts_by_table):
        table.remove()
    return result_df


def _partition_graph(
    seeds_df: DataFrame, edges_df: DataFrame, partition_size: int
) -> tuple[ScratchTable, list[tuple], set[int]]:
    """Range-partition the seeds and edges by node.

    Returns the rows with their `part`, sorted (lower bound, partition id) pairs, and the partitions with a seed.
    """
    # Target nodes count towards partition size even if they have no outgoing edges.
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, target, target, NULL) AS (node, target)"
    ).dropna(subset="node")
    staging_table = ScratchTable(
        union_all([endpoints_df.distinct(), seeds_df.distinct()], fill_missing=True)
    )
    partitioned_df = staging_table.rows.repartitionByRange(
        max(1, math.ceil(staging_table.rows.count() / partition_size)), "node"
    )
    graph = ScratchTable(partitioned_df.withColumn("part", F.spark_partition_id()))
    staging_table.remove()
    part_stats = (
        graph.rows.groupBy("part").agg(F.min("node"), F.some("is_offer")).collect()
    )
    return (
        graph,
        sorted((min_node, part) for part, min_node, _ in part_stats),
        {part for part, _, has_seed in part_stats if has_seed},
    )


def _get_settled_paths(table: ScratchTable, parts: set[int]) -> DataFrame:
    return table.rows.where(~F.col("is_offer") & isin_integers("part", parts))


def _search_partitions(
    borders: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(*batch.select([*_PATHS_SCHEMA.names, "target"]).to_pydict().values())
        for batch in batches
    )
    paths = chain.from_iterable(
        _search_partition(borders, part, part_rows)
        for part, part_rows in groupby(rows, _PART)
    )
    for path_batch in batched(paths, 10_000):
        yield pa.record_batch(list(zip(*path_batch)), _PATHS_SCHEMA)


def _search_partition(
    borders: list[tuple], part: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Run Dijkstra's algorithm from a partition's candidates, per `walk`. Edge rows (null `walk`) must come first.

    Every other partition may send a candidate for the same node, so only the best one per node is kept.
    """
    adjacency: dict[str, list[str]] = {}
    for walk, walk_rows in groupby(rows, _WALK):
        best_paths, candidates = {}, {}
        for *_, node, depth, origin, is_candidate, target in walk_rows:
            if walk is None:
                adjacency.setdefault(node, []).append(target)
            elif not is_candidate:
                best_paths[node] = depth, origin
            elif node not in candidates or (depth, origin) < candidates[node]:
                candidates[node] = depth, origin
        heap = [(*path, node) for node, path in candidates.items()]
        heapify(heap)
        while heap:
            depth, origin, node = heappop(heap)
            if node not in best_paths or (depth, origin) < best_paths[node]:
                best_paths[node] = depth, origin
                for target in adjacency.get(node, ()):
                    heappush(heap, (depth + 1, origin, target))
        for node, path in best_paths.items():
            _, owner_part = borders[bisect_right(borders, node, key=itemgetter(0)) - 1]
            yield owner_part, walk, node, *path, owner_part != part
