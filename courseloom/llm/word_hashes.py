"""Vectorized 64-bit word hashing for batches of texts, computed on raw bytes without a Python object per word."""

import numpy as np

from courseloom.llm.batches import lengths_to_offsets, mix64, iter_text_chunks

# Small enough to fit in the CPU cache.
_SLICE_BYTES = 1 << 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and each text's offset into them. Splits on ASCII whitespace and lowercases A-Z."""
    hashes, starts, chunk_offset = [], [], 0
    for chunk in iter_text_chunks(b" ".join(texts), _SLICE_BYTES):
        chunk_hashes, local_starts = _hash_words(chunk.lower())
        hashes.append(chunk_hashes)
        starts.append(local_starts + chunk_offset)
        chunk_offset += len(chunk)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and start offset. The hash sums 8-byte blocks, each mixed with the remaining length."""
    padded = np.frombuffer(b" " + text + b" " * 8, np.uint8)
    is_space = (padded == ord(" ")) | (padded - ord("\t") <= ord("\r") - ord("\t"))
    starts, stops = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T

    block_counts = (stops - starts + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    byte_offsets = (starts - 8 * block_offsets[:-1]).repeat(block_counts) + np.arange(
        0, 8 * block_offsets[-1], 8
    )
    remaining_bytes = stops.repeat(block_counts) - byte_offsets
    uint64_view = np.ndarray(len(text) + 1, "<u8", padded, offset=1, strides=1)
    block_hashes = mix64(
        (uint64_view[byte_offsets] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip"))
        + remaining_bytes.view("u8") * _GOLDEN_RATIO
    )
    return (
        np.diff(np.append(np.uint64(0), block_hashes.cumsum())[block_offsets]),
        starts,
    )
