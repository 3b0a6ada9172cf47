"""Counts keyed by 64-bit hash, aggregated by Spark and stored as sorted arrays that workers memory-map.

Hashes are sharded by their leading bits. A shard file is a sequence of little-endian 64-bit words:

    the number of distinct count rows, followed by those rows (the dictionary)
    the entries in ascending order: the hash's next 48 bits, with its dictionary index in the low bits

Nearly all n-grams share a few rows of small counts, so an entry takes eight bytes regardless of the number of
count columns. In a shard of a million entries, the false positive rate is about one in 300 million.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.llm.batches import (
    binary_column,
    flat_values,
    run_starts,
    mix64,
    pack_by_shard,
)
from courseloom.llm.frames import freeing_shuffles
from courseloom.llm.shared_files import MappedFolder, create_file, make_folder
from courseloom.llm.sorted_hashes import (
    distinct_hashes,
    interpolation_search,
    approximate_argsort,
)
from courseloom.sources.scratch import materialise

PARTIAL_COUNTS_SCHEMA = "shard long, hashes binary, counts binary"

# Merge a shard's partial counts once this many records are buffered, to bound task memory.
_RECORDS_PER_MERGE = 1 << 20
_MIN_ROW_BITS = 16


@dataclass(frozen=True)
class HashArrays:
    files: MappedFolder
    shard_bits: int
    width: int

    def counts_of(self, hashes: np.ndarray, columns: int) -> np.ndarray:
        """Look up the first `columns` counts for each hash, or zeros if missing. Reads each shard once, in order."""
        unique_hashes, inverse = distinct_hashes(hashes)
        shards = unique_hashes >> (64 - self.shard_bits)
        counts = np.zeros((len(unique_hashes), columns))
        for start, stop in pairwise([*run_starts(shards), len(unique_hashes)]):
            shard_data = self.files[str(shards[start])]
            count_rows = (
                shard_data[1 : 1 + int(shard_data[0]) * self.width]
                .view(np.int64)
                .reshape(-1, self.width)
            )
            if len(count_rows):
                entries = shard_data[1 + count_rows.size :]
                row_mask = _row_mask(len(count_rows))
                lookup_keys = unique_hashes[start:stop] << self.shard_bits & ~row_mask
                row_ids = (
                    entries.take(
                        interpolation_search(entries, lookup_keys), mode="clip"
                    )
                    ^ lookup_keys
                )
                found = np.flatnonzero(row_ids <= row_mask)
                counts[start + found] = count_rows.take(
                    row_ids[found].view(np.int64), axis=0
                )[:, :columns]
        return counts.take(inverse, axis=0)


def aggregate_partial_counts(
    hashes: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.RecordBatch:
    """Sum a task's `counts`, shaped (columns, hashes), by hash and pack them as `PARTIAL_COUNTS_SCHEMA` rows.

    Each hash is truncated to the six bytes stored in its shard. Identical count rows are grouped together and
    compressed column by column, which reduces them to about one byte each.
    """
    hashes, counts = _sum_by_hash(hashes, counts)
    shards = hashes >> (64 - shard_bits)
    fingerprints = mix64(
        (np.cbrt(np.arange(2, 2 + len(counts))) @ counts).view(np.uint64)
    )
    order = approximate_argsort(
        shards << (64 - shard_bits) | fingerprints >> shard_bits
    )
    truncated_hashes = (hashes[order] << shard_bits).view("<u2").reshape(-1, 4)[:, 1:]
    compressor = zstandard.ZstdCompressor()
    _, *blocks = np.split(
        counts.astype("<f4").take(order, axis=1), run_starts(shards), axis=1
    )
    compressed = pa.array(
        [compressor.compress(np.ascontiguousarray(block)) for block in blocks],
        pa.binary(),
    )
    return pack_by_shard(shards, hashes=truncated_hashes).append_column(
        "counts", compressed
    )


def write_hash_arrays(
    counts_df: DataFrame, folder: str, shard_bits: int, width: int
) -> tuple[HashArrays, DataFrame]:
    """Sum partial counts and write the shards to a new folder. Counts may be fractions that sum to integers.

    Returns the arrays and a per-shard histogram of the number of `hashes` with each distinct row of `counts`.
    """
    spark = counts_df.sparkSession
    uri = make_folder(spark, folder)

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hashes, counts = _merge(batches, width)
        encoded = binary_column(
            np.rint(counts.T).astype("<i8"), np.arange(len(hashes) + 1)
        ).dictionary_encode()
        rows = flat_values(encoded.dictionary, "<i8").reshape(-1, width)
        row_ids = encoded.indices.to_numpy()
        entries = hashes & ~_row_mask(len(rows)) | row_ids.astype(np.uint64)
        with create_file(f"{uri}/{key[0]}") as file:
            file.write(np.append(len(rows), rows).astype("<u8"))
            file.write(entries)
        yield pa.record_batch(
            {
                "counts": pa.array(list(rows), pa.list_(pa.int64())),
                "hashes": np.bincount(row_ids),
            }
        )

    shards_df = spark.range(1 << shard_bits, numPartitions=1).select(
        "id", F.lit(b""), F.lit(b"")
    )
    stats_df = (
        counts_df.union(shards_df)
        .groupBy("shard")
        .applyInArrow(write_shard, "counts array<long>, hashes long")
    )
    with freeing_shuffles(spark):
        histogram_df = materialise(stats_df)
    return HashArrays(MappedFolder(spark, uri), shard_bits, width), histogram_df


def _row_mask(num_rows: int) -> np.uint64:
    return np.uint64((1 << max(num_rows.bit_length(), _MIN_ROW_BITS)) - 1)


def _merge(
    batches: Iterator[pa.RecordBatch], width: int
) -> tuple[np.ndarray, np.ndarray]:
    partials = []
    num_buffered = 0
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        if num_buffered >= _RECORDS_PER_MERGE:
            partials = [_sum_by_hash(*map(np.hstack, zip(*partials)))]
            num_buffered = 0
        hashes = (
            np.pad(flat_values(batch["hashes"], "<u2").reshape(-1, 3), [(0, 0), (1, 0)])
            .ravel()
            .view("<u8")
        )
        blocks = (
            block and decompressor.decompress(block)
            for block in batch["counts"].to_pylist()
        )
        partials.append(
            (
                hashes,
                np.hstack(
                    [np.frombuffer(block, "<f4").reshape(width, -1) for block in blocks]
                ),
            )
        )
        num_buffered += len(hashes)
    return _sum_by_hash(*map(np.hstack, zip(*partials)))


def _sum_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, inverse = distinct_hashes(hashes)
    sums = np.empty((len(counts), len(unique_hashes)))
    for total, column in zip(sums, counts):
        total[:] = np.bincount(inverse, column)
    return unique_hashes, sums
