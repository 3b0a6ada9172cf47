"""Distributed connected components for graphs too large for a single machine."""

import sys
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.operators.keyed import lookup_join
from courseloom.sources.scratch import ScratchTable, materialise

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits the edges a task holds in memory: one million at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Label string `node`s that are transitively connected by shared `tie` keys. Duplicate rows are allowed.

    Returns `node` and `component`, a representative node of the component. Nodes that share no key
    with another node are omitted.

    Each iteration connects the nodes sharing a key to a hub chosen among them by hash, so a key with
    n nodes costs n edges. Each task then contracts its local edges to roots. A node assigned multiple
    roots links them in the next iteration. The graph shrinks by a constant factor per iteration
    regardless of its diameter, and a graph that fits in one task needs a single iteration.
    """
    root_tables = []
    for seed in count():
        edges_df = _edges_to_hubs(memberships_df, seed).hint("rebalance", "node")
        root_tables.append(
            ScratchTable(edges_df.mapInArrow(_find_roots, "node string, root string"))
        )
        if root_tables[-1].rows.isEmpty():
            break
        memberships_df = root_tables[-1].rows.select(
            F.col("root").alias("node"), F.col("node").alias("tie")
        )

    contractions = [
        table.rows.groupBy("node").agg(F.min("root").alias("component"))
        for table in root_tables[:-1] or root_tables
    ]
    labels_df = contractions.pop()
    for previous_df in reversed(contractions):
        relabelled_df = lookup_join(
            previous_df, labels_df.toDF("component", "merged_into"), "component"
        )
        labels_df = relabelled_df.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    labels_df = materialise(labels_df)
    for table in root_tables:
        table.remove()
    return labels_df


def _edges_to_hubs(memberships_df: DataFrame, seed: int) -> DataFrame:
    sort_key = F.struct(F.xxhash64("node", F.lit(seed)), "node")
    hubs_df = memberships_df.groupBy("tie").agg(
        F.min(sort_key)["node"].alias("hub"), F.max(sort_key)["node"].alias("other")
    )
    return lookup_join(
        memberships_df, hubs_df.where(F.col("hub") != F.col("other")), "tie", "inner"
    ).select("hub", "node")


def _find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign connected nodes a common root using union-find. Hubs are indexed first, so the root is always a hub."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        nodes = pa.concat_arrays(
            [batch[endpoint] for endpoint in ("hub", "node") for batch in chunk]
        ).dictionary_encode()
        edges = nodes.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(nodes.dictionary))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch(
            {"node": nodes.dictionary, "root": nodes.dictionary.take(root)}
        )
