"""Store a corpus as a single stream of token ids, sorted by `doc_id`, in a folder of shard files.

Tasks write shards (see `token_shards`) under unique file names. The Parquet table `manifest`, which Spark
commits last, lists the valid shards and their start offsets in the stream. Orphaned files from failed or
retried tasks are not listed, so they are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courseloom.llm.batches import PerWorker, binary_column, split_text_batches
from courseloom.llm.frames import freeing_shuffles, select_texts
from courseloom.llm.shared_files import create_file, full_uri, make_folder, open_file
from courseloom.llm.token_shards import ShardReader, ShardWriter
from courseloom.llm.tokenizing import ENCODE_BYTES, shared_encoder

_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, start long"
# Capped because a shard's document table is held in memory.
_DOCUMENTS_PER_SHARD = 1 << 20
_IDS_PER_BATCH = 1 << 21


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 16,
    shard_ids: int = 1 << 28,
    level: int = 3,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new folder. Fails if the folder exists.

    Shards roll over soon after `shard_ids` ids, always at a document boundary. A null or empty text produces only
    `end_id`. Null `doc_id`s sort first; rows with a duplicate `doc_id` are all written, ordered by text hash.
    Other columns are ignored. Empty input produces a store with no shards.
    """
    spark = docs_df.sparkSession
    uri = make_folder(spark, folder)
    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_df = (
        select_texts(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(_encode, shared_encoder(spark, tokenizer_path), end_id)
    write = partial(
        _write_shards,
        uri,
        partial(ShardWriter, block_ids=block_ids, level=level),
        shard_ids,
    )
    shards_df = sorted_df.mapInArrow(
        lambda batches: write(encode(batches)),
        "place long, file string, n_documents long, n_tokens long",
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("place")) - F.col("n_tokens")
    with freeing_shuffles(spark):
        shards_df.withColumn("start", start_offset).drop("place").write.parquet(
            f"{folder}/manifest"
        )


def read_tokens(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**62
) -> DataFrame:
    """Read the documents that overlap the token range `[start, stop)`, by default all. Only their chunks are read.

    Returns `doc_id`, the `start` offset in the stream, `n_tokens`, and `ids` as little-endian uint32 values.
    """
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards_df = manifest_df.where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    read = partial(_read_shards, full_uri(spark, folder), start, stop)
    partitioned_df = shards_df.repartitionByRange(max(shards_df.count(), 1), "start")
    return partitioned_df.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode(
    encoder: PerWorker, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in split_text_batches(batches, ENCODE_BYTES):
        token_ids, offsets = encoder.get().encode(batch["text"], end_id)
        yield batch["doc_id"], token_ids, np.diff(offsets)


def _write_shards(
    folder: str, new_writer: partial, shard_ids: int, runs: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    for shard_index, first_batch in enumerate(
        runs, TaskContext.get().partitionId() << 32
    ):
        file_name = f"{shard_index:016x}-{uuid.uuid4().hex}.tokens"
        with create_file(f"{folder}/{file_name}") as file:
            writer = new_writer(file)
            for batch in chain([first_batch], runs):
                writer.append(*batch)
                if (
                    writer.n_tokens >= shard_ids
                    or writer.n_documents >= _DOCUMENTS_PER_SHARD
                ):
                    break
            writer.finish()
        shard = {
            "place": shard_index,
            "file": file_name,
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
        }
        yield pa.RecordBatch.from_pylist([shard])


def _read_shards(
    folder: str, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{shard['file']}") as file:
            reader = ShardReader(file)
            global_offsets = reader.offsets + shard["start"]
            doc_indices = np.flatnonzero(
                (global_offsets[:-1] < stop) & (global_offsets[1:] > start)
            )
            batch_starts = doc_indices[
                np.diff(reader.offsets[doc_indices] // _IDS_PER_BATCH, prepend=-1) > 0
            ]
            for doc_start, doc_stop in pairwise([*batch_starts, *doc_indices[-1:] + 1]):
                offsets = reader.offsets[doc_start : doc_stop + 1]
                token_ids = binary_column(
                    reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                columns = [
                    reader.doc_ids[doc_start:doc_stop],
                    global_offsets[doc_start:doc_stop],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
