"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance r share a variant that is within ceil(r/2) bits of each. Every distinct
fingerprint therefore emits all variants in that Hamming ball, and the rows are shuffled by variant. This finds
every link and avoids hot keys: the number of fingerprints that emit a variant is bounded by the size of the ball.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courseloom.llm.batches import iter_text_chunks, split_text_batches, utf8_texts
from courseloom.llm.bloom import build_bloom_filter
from courseloom.llm.frames import row_hash, select_texts
from courseloom.operators.graphs import connected_components
from courseloom.operators.keyed import lookup_join
from courseloom.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster rows into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row, including duplicates: `doc_id`, `fingerprint` as 16 hex digits, and
    `component_id`, the cluster's smallest non-null id. Other columns are ignored. Empty input gives an empty result.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A fingerprint bit is set if it is set in
    the XXH64 of more than half of the text's shingles. A text with fewer than `shingle_words` words is a single
    shingle, and a null or blank text has fingerprint zero.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    labelled = lookup_join(
        fingerprints, _cluster_fingerprints(fingerprints, max_distance), "fingerprint"
    )
    return labelled.select(
        "doc_id", _hex("fingerprint").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each `near_duplicates` cluster to one row with its smallest id, preserving all columns.

    Only rows that a Bloom filter flags as possible members of a multi-row cluster are shuffled.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    duplicate_clusters = _cluster_fingerprints(fingerprints, max_distance).where(
        F.col("size") > 1
    )
    members = materialise(
        lookup_join(fingerprints, duplicate_clusters, "fingerprint", "inner")
        .select("doc_id", "hash", "group")
        .distinct()
    )
    may_be_member = build_bloom_filter(members, F.col("hash")).may_hold(row_hash())

    candidates = docs.where(may_be_member).select(
        "doc_id", row_hash().alias("hash"), F.struct("*").alias("row")
    )
    false_positive_key = F.when(F.col("group").isNull(), F.struct("doc_id", "hash"))
    groups = lookup_join(candidates, members, ["doc_id", "hash"]).groupBy(
        "group", false_positive_key
    )
    deduplicated = groups.agg(
        F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "hash")).alias("winner")
    )
    return docs.where(~may_be_member).union(deduplicated.select("winner.*"))


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges (`fingerprint`, `hub`) within `max_distance` bits that give the same components as all such pairs.

    `fingerprints` must be distinct. Fingerprints that share a variant are paired only with the one nearest to it,
    the hub. If two of them are linked through this variant, the hub is within `max_distance` bits of both.
    """
    bit_flips = [
        bits
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), count)
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    fingerprint = F.col("fingerprint")
    variants = fingerprints.select(fingerprint, F.explode(F.lit(masks)).alias("mask"))
    variants = variants.select(
        fingerprint.bitwiseXOR(F.col("mask")).alias("variant"), "mask"
    )

    variant_window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    hub_mask = F.first("mask").over(
        variant_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pairs = variants.select(
        F.col("variant").bitwiseXOR(F.col("mask")).alias("fingerprint"),
        F.col("variant").bitwiseXOR(hub_mask).alias("hub"),
    )
    return pairs.where(
        F.bit_count(fingerprint.bitwiseXOR(F.col("hub"))).between(1, max_distance)
    ).distinct()


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its cluster's label (`group`), row count (`size`) and `component_id`."""
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("size")
    )
    nodes = materialise(nodes).withColumn("node", _hex("fingerprint"))
    edges = materialise(find_hamming_edges(nodes, max_distance))
    node_hubs = edges.select(
        F.explode(F.array(_hex("fingerprint"), _hex("hub"))).alias("node"),
        _hex("hub").alias("tie"),
    )

    labelled = lookup_join(nodes, connected_components(node_hubs), "node").withColumn(
        "group", F.coalesce("component", "node")
    )
    linked = labelled.where(F.col("component").isNotNull())
    cluster_stats = linked.groupBy("group").agg(
        F.min("component_id").alias("least"), F.sum("size").alias("rows")
    )
    return lookup_join(labelled, cluster_stats, "group").select(
        "fingerprint",
        "group",
        F.coalesce("least", "component_id").alias("component_id"),
        F.coalesce("rows", "size").alias("size"),
    )


def _hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = select_texts(docs, row_hash().alias("hash"))
    schema = "doc_id long, hash long, fingerprint long"
    return materialise(
        texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        fingerprints = np.concatenate(
            [_fingerprint(text, shingle_words) for text in utf8_texts(batch)]
        ).view("<i8")
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _fingerprint(text: bytes, shingle_words: int) -> np.ndarray:
    """Compute a text's SimHash fingerprint as eight little-endian bytes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles)


def _shingles(text: bytes, size: int) -> Iterator[Iterator[tuple[bytes, ...]]]:
    """Yield an iterator of word shingles per text chunk, including shingles that span chunk boundaries."""
    overlap, has_full_shingle = [], False
    for chunk in iter_text_chunks(text):
        words = overlap + chunk.lower().split()
        yield zip(*(words[offset:] for offset in range(size)))
        has_full_shingle |= len(words) >= size
        overlap = words[max(0, len(words) - size + 1) :]
    if overlap and not has_full_shingle:
        yield iter([tuple(overlap)])
