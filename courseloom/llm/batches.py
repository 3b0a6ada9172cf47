"""Executor-side helpers for size-bounded text batches and conversion between NumPy and Arrow."""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike
from pyspark import cloudpickle
from pyspark.sql import SparkSession

TEXT_BATCH_BYTES = 1 << 20

_WHITE_SPACE = re.compile(rb"\s")


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has under `target_bytes` of `text`, excluding its first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.binary()).to_pylist()


def iter_text_chunks(
    text: bytes, target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[bytes]:
    """Yield chunks of roughly `target_bytes` without splitting words. Empty text yields one empty chunk."""
    start = 0
    while separator := _WHITE_SPACE.search(text, start + target_bytes):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row range of `values` into one binary value. Spark transfers binary much faster than arrays."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.array(offsets * row_bytes, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flat_values(column: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Read the concatenated bytes of a binary or string column as a flat array of `dtype`."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    start, stop = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:stop], dtype)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values.astype(np.int64), prepend=-1))


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per `shard` to shuffle fewer rows. Input must be sorted by `shards`."""
    starts = run_starts(shards)
    offsets = np.append(starts, len(shards))
    packed = {name: binary_column(values, offsets) for name, values in columns.items()}
    return pa.record_batch({"shard": shards[starts].astype(np.int64), **packed})


class PerWorker:
    """A value that is lazily initialised once per Python worker and reused across the tasks of a job."""

    def __init__(self, spark: SparkSession, build: Callable[[], object]):
        self._holder = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self):
        holder = self._holder.value
        if "value" not in holder:
            holder["value"] = pickle.loads(holder["build"])()
        return holder["value"]


class WordCache:
    """Cache an expensive per-word function, evicting the newer, rarer half of the words above `capacity` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 48 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._words = self._results = None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the results for `words` in input order. The words must be distinct."""
        if self._words is None:
            self._words, self._results = words[:0], self._compute(words[:0])
        if self._words.nbytes + self._results.nbytes > self._capacity:
            self._words, self._results = (
                cached[: len(cached) // 2] for cached in (self._words, self._results)
            )

        # Look up the cached words in the input to avoid rebuilding a hash table of the whole cache on each call.
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._results.take(cache_indices)
