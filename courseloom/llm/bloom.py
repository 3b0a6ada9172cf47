"""Sharded Bloom filters, built and memory-mapped on executors so that no process has to hold a whole filter."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.llm.batches import flat_values, mix64, pack_by_shard
from courseloom.llm.shared_files import MappedFolder, create_file, make_folder
from courseloom.sources.scratch import scratch_folder

# Three probes and 12 bits per row give a false positive rate of about 1%.
PROBES = 3
BITS_PER_ROW = 12
SHARD_BITS = 1 << 25
# Enough for 45 billion rows. Beyond that the false positive rate rises, but there are still no false negatives.
MAX_BITS = 1 << 39
# All probes for a key fall within one cache line.
_BLOCK_BITS = 512


@dataclass(frozen=True)
class _BloomLayout:
    shards: int
    blocks_per_shard: int

    def probes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's shard id and its bit positions within that shard."""
        shards, blocks = np.divmod(
            hashes % np.uint64(self.shards * self.blocks_per_shard),
            self.blocks_per_shard,
        )
        bit_offsets = (
            mix64(hashes)[:, None] >> np.arange(0, 16 * PROBES, 16, dtype=np.uint64)
        ) % _BLOCK_BITS
        return shards.astype(np.int64), (
            blocks[:, None] * _BLOCK_BITS + bit_offsets
        ).astype(np.uint32)


@dataclass(frozen=True)
class BloomFilter:
    geometry: _BloomLayout
    files: MappedFolder
    filled_shards: frozenset[int]

    def may_hold(self, hash_col: Column) -> Column:
        """Test each hash for membership. False positives are possible, but false negatives are not."""

        @F.arrow_udf("boolean")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self._test(hashes.to_numpy().view(np.uint64)))

        return might_contain(hash_col)

    def _test(self, hashes: np.ndarray) -> np.ndarray:
        shards, bits = self.geometry.probes(hashes)
        order = np.argsort(shards)
        unique_shards, starts = np.unique(shards[order], return_index=True)
        maybe_present = np.zeros(len(hashes), bool)
        for shard, (start, stop) in zip(
            unique_shards.tolist(), pairwise([*starts, len(order)])
        ):
            if shard in self.filled_shards:
                row_indices = order[start:stop]
                bitmap = self.files[str(shard)].view(np.uint8)
                maybe_present[row_indices] = (
                    bitmap[bits[row_indices] >> 3] >> (bits[row_indices] & 7) & 1
                ).all(axis=1)
        return maybe_present


def build_bloom_filter(
    df: DataFrame, hash_col: Column, at_least: int = 1, shard_bits: int = SHARD_BITS
) -> BloomFilter:
    """Build a Bloom filter of the non-null 64-bit hashes that occur in `at_least` or more rows.

    Each row increments the counters at its probe positions, and a bit is set if its counter reaches
    `at_least`. Each batch emits a hash at most that many times, so hot keys don't skew a shard.
    """
    spark = df.sparkSession
    num_bits = min(max(df.count(), 1) * BITS_PER_ROW, MAX_BITS)
    num_shards = math.ceil(num_bits / shard_bits)
    geometry = _BloomLayout(num_shards, math.ceil(num_bits / num_shards / _BLOCK_BITS))
    shard_dir = make_folder(spark, scratch_folder(spark, "bloom"))
    hashes_df = df.select(hash_col.alias("hash"))
    probes_df = hashes_df.mapInArrow(
        partial(_count_probes, geometry, at_least), "shard long, bits binary"
    )

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(geometry.blocks_per_shard * _BLOCK_BITS, np.uint8)
        for batch in batches:
            positions, counts = np.unique(
                flat_values(batch["bits"], np.uint32), return_counts=True
            )
            counters[positions] = np.minimum(counters[positions] + counts, at_least)
        with create_file(f"{shard_dir}/{key[0]}") as file:
            file.write(np.packbits(counters == at_least, bitorder="little"))
        yield pa.record_batch({"shard": [key[0].as_py()]})

    written_shards_df = probes_df.groupBy("shard").applyInArrow(
        write_shard, "shard long"
    )
    filled_shards = frozenset(row.shard for row in written_shards_df.collect())
    return BloomFilter(geometry, MappedFolder(spark, shard_dir), filled_shards)


def _count_probes(
    geometry: _BloomLayout, at_least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        hashes, counts = np.unique(
            batch["hash"].to_numpy().view(np.uint64), return_counts=True
        )
        shards, bits = geometry.probes(hashes.repeat(np.minimum(counts, at_least)))
        order = np.argsort(shards, kind="stable")
        yield pack_by_shard(shards[order], bits=bits[order])
