"""Packs documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenises and packs its own partition, so no shuffle is needed. A task keeps a bounded number
of sequences open, and wastes about one sequence of capacity at the end of its partition.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courseloom.llm.batches import PerWorker, split_text_batches
from courseloom.llm.frames import select_texts
from courseloom.llm.tokenizing import ENCODE_BYTES, shared_encoder

_SEQUENCES_SCHEMA = """
    sequence_id long, ids binary,
    pieces array<struct<doc_id long, piece int, start long, length long, offset long>>
"""
_ID_BYTES = 4
_SEQUENCES_PER_BATCH = 1024
# Smaller partitions are coalesced, since they have too few pieces to pack efficiently.
_MIN_PARTITION_BYTES = 2 << 20


class Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    open_bins: int = 1024,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and pack the token ids into sequences of at most `capacity` tokens.

    Returns `sequence_id`, its `ids` as little-endian unsigned 32-bit integers, and its `pieces` in order:
    `doc_id`, zero-based `piece`, `start` in the document, `length`, and `offset` in the sequence. Only
    documents longer than `capacity` are split: the first piece holds the remainder and the others are full.

    A null or empty text produces only `end_id`. Duplicate rows are each packed, null document ids are preserved,
    and other columns are ignored. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    estimated_bytes = int(
        docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    texts = select_texts(docs).coalesce(
        min(estimated_bytes // _MIN_PARTITION_BYTES + 1, 2**31 - 1)
    )
    schema = StructType.fromDDL(_SEQUENCES_SCHEMA)
    tokenize = partial(
        _tokenize_into_pieces, shared_encoder(spark, tokenizer_path), end_id, capacity
    )
    to_batches = partial(_sequence_batches, to_arrow_schema(schema))
    # Sort each partition so that a retried task builds the same sequences.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(
        lambda batches: to_batches(best_fit(tokenize(batches), capacity, open_bins)),
        schema,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_documents` into one row per piece, with its `sequence_id` and slice of `ids`."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    ids_slice = F.col("ids").substr(
        F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
    )
    return pieces.withColumn("ids", ids_slice)


def best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Assign each piece to the fullest open bin that fits it, and yield the bins as they close.

    If a new bin would exceed the `open_bins` limit, the fullest bin is closed. Pieces are processed in batches of
    `open_bins`, longest first, so that short pieces fill the remaining gaps.
    """
    bins = _OpenBins(capacity)
    for batch in batched(pieces, open_bins):
        for piece in sorted(batch, key=attrgetter("length"), reverse=True):
            free_space, contents = bins.take_fullest(least_free=piece.length) or (
                capacity,
                [],
            )
            contents.append(piece)
            if free_space == piece.length:
                yield contents
                continue
            if bins.count == open_bins:
                yield bins.take_fullest()[1]
            bins.put(free_space - piece.length, contents)
    while bins.count:
        yield bins.take_fullest()[1]


class _OpenBins:
    """Open bins indexed by free space. Bit n of the bitset is set if some bin has exactly n free slots."""

    def __init__(self, capacity: int):
        self.count = self._bitset = 0
        self._by_free: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def put(self, free_space: int, contents: list[Piece]) -> None:
        self._by_free[free_space].append(contents)
        self._bitset |= 1 << free_space
        self.count += 1

    def take_fullest(self, least_free: int = 0) -> tuple[int, list[Piece]] | None:
        if not (candidate_bits := self._bitset >> least_free):
            return None
        free_space = least_free + (candidate_bits & -candidate_bits).bit_length() - 1
        if len(self._by_free[free_space]) == 1:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return free_space, self._by_free[free_space].pop()


def _tokenize_into_pieces(
    encoder: PerWorker, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    for batch in split_text_batches(batches, ENCODE_BYTES):
        ids, offsets = encoder.get().encode(batch["text"], end_id)
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
        ):
            for piece_idx, stop in enumerate(
                reversed(range(doc_end, doc_start, -capacity))
            ):
                start = max(doc_start, stop - capacity)
                yield Piece(
                    doc_id,
                    piece_idx,
                    start - doc_start,
                    stop - start,
                    ids[start:stop].tobytes(),
                )


def _sequence_batches(
    schema: pa.Schema, bins: Iterator[list[Piece]]
) -> Iterator[pa.RecordBatch]:
    def build_piece_structs(contents: list[Piece]) -> list[tuple]:
        offsets = accumulate((piece.length for piece in contents), initial=0)
        return [
            (piece.doc_id, piece.number, piece.start, piece.length, offset)
            for piece, offset in zip(contents, offsets)
        ]

    for batch in batched(
        enumerate(bins, TaskContext.get().partitionId() << 32), _SEQUENCES_PER_BATCH
    ):
        rows = [
            (
                sequence_id,
                b"".join(piece.ids for piece in contents),
                build_piece_structs(contents),
            )
            for sequence_id, contents in batch
        ]
        yield pa.record_batch(list(zip(*rows)), schema)
