"""Shard file format for token ids, compressed by byte plane. All numbers are little-endian.

    chunks       `block_ids` ids per chunk, split into four planes, one per byte position; each plane is a
                 checksummed zstandard frame, or is omitted if it is all zeros
    chunk index  uint64: start offset of each plane, followed by the end offset of the last one
    documents    per document: int64 id, one-byte null flag (1 if the id is null), int64 token count
    trailer      uint64: `block_ids`, chunk count, document count; followed by the magic bytes

The high bytes of token ids vary far less than the low bytes, so they compress better separately. The index
provides random access: reading a range of ids only decompresses the chunks that contain it.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from courseloom.llm.batches import lengths_to_offsets

MAGIC = b"TOKPLAN1"

_BYTE_PLANES = 4
_TRAILER_FORMAT = "<3Q8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("length", "<i8")])


class ShardWriter:
    def __init__(self, file: pa.NativeFile, block_ids: int, level: int):
        self._file, self._block_ids = file, block_ids
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, "<u4")
        self._plane_sizes: list[int] = []
        self._documents: list[np.ndarray] = []
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        fields = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_null()),
            lengths,
        ]
        self._documents.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        self._file.write(lengths_to_offsets(self._plane_sizes).astype("<u8"))
        for documents in self._documents:
            self._file.write(documents.tobytes())
        n_chunks = len(self._plane_sizes) // _BYTE_PLANES
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT, self._block_ids, n_chunks, self.n_documents, MAGIC
            )
        )

    def _write_chunk(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        for plane in np.ascontiguousarray(
            block.view(np.uint8).reshape(-1, _BYTE_PLANES).T
        ):
            self._plane_sizes.append(
                self._file.write(self._compressor.compress(plane)) if plane.any() else 0
            )


class ShardReader:
    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        self._block_ids, n_chunks, n_documents, magic = struct.unpack(
            _TRAILER_FORMAT, self._read(trailer_offset, file.size())
        )
        if magic != MAGIC:
            raise ValueError("not a whole token shard")
        documents_offset = trailer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        self._index = np.frombuffer(
            self._read(
                documents_offset - 8 * (n_chunks * _BYTE_PLANES + 1), documents_offset
            ),
            "<u8",
        ).tolist()
        documents = np.frombuffer(
            self._read(documents_offset, trailer_offset), _DOCUMENT_DTYPE
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.offsets = lengths_to_offsets(documents["length"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in `[start, stop)`. The range must not be empty."""
        first_chunk = start // self._block_ids
        last_chunk = (stop - 1) // self._block_ids
        token_ids = np.concatenate(
            [
                self._chunk(chunk_index)
                for chunk_index in range(first_chunk, last_chunk + 1)
            ]
        )
        return token_ids[start - first_chunk * self._block_ids :][: stop - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        block = np.zeros((self._block_ids, _BYTE_PLANES), np.uint8)
        for plane_index, frame in enumerate(self._frames(chunk_index)):
            if frame:
                plane = np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                block[: len(plane), plane_index] = plane
        return block.view("<u4").ravel()

    def _frames(self, chunk_index: int) -> Iterator[bytes]:
        offsets = self._index[
            chunk_index * _BYTE_PLANES : (chunk_index + 1) * _BYTE_PLANES + 1
        ]
        data = self._read(offsets[0], offsets[-1])
        return (
            data[start - offsets[0] : stop - offsets[0]]
            for start, stop in zip(offsets, offsets[1:])
        )

    def _read(self, start: int, stop: int) -> bytes:
        return self._file.read_at(stop - start, start)
