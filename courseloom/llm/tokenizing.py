"""Tokenization with the `tokenizers` library, encoding each distinct word only once per worker.

Word-based tokenizers never merge across the start of whitespace, or between a word and a trailing period or
comma. Splitting texts at these boundaries and caching the ids of each piece gives the same ids about five
times as fast. If a tokenizer fails a probe of this assumption, the encoder falls back to whole texts.
"""

import os
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from courseloom.llm.batches import (
    PerWorker,
    WordCache,
    binary_column,
    flat_values,
    lengths_to_offsets,
)
from courseloom.sources.files import read_text

# Larger batches have a higher share of duplicate words.
ENCODE_BYTES = 4 << 20

_PROBE_TEXT = "It's 3.14, e.g. Ünï,\n\n  two\twords\u00a0 \u2003 and...\r\n<|endoftext|> 1,000 ΟΔΟΣ. e\u0301. (x). \n"
_WORDS_PER_CALL = 2048

_OTHER, _SPACE, _ALPHANUMERIC, _STOP = range(4)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _ALPHANUMERIC if byte.isalnum() else _STOP if byte in b".," else _OTHER
        )
        for byte in map(int.to_bytes, range(256))
    ],
    np.uint8,
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the submitting machine's `$TOKENIZER_DIR`."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def shared_encoder(spark: SparkSession, tokenizer_path: str) -> PerWorker:
    """Create a per-worker `Encoder`. The vocabulary file, a few megabytes, is broadcast."""
    return PerWorker(spark, partial(Encoder, read_text(spark, tokenizer_path)))


class Encoder:
    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids_of = WordCache(self._ask_tokenizer)
        self._by_words = True
        probe = pa.array([_PROBE_TEXT], pa.binary())
        self._by_words = np.array_equal(
            self.encode(probe, 0)[0][:-1], self._ask_tokenizer(probe).flatten()
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and each text's offset into them."""
        data = flat_values(texts, np.uint8)
        text_offsets = lengths_to_offsets(pc.binary_length(texts))
        is_boundary = (
            _word_starts(data) if self._by_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_column(data, boundaries).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = lengths_to_offsets(token_ids.value_lengths())[
            np.searchsorted(boundaries, text_offsets)
        ]
        return np.insert(
            token_ids.flatten().to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _ask_tokenizer(self, words: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        texts = (word.decode(errors="replace") for word in words.to_pylist())
        token_ids = [
            encoding.ids
            for batch in batched(texts, _WORDS_PER_CALL)
            for encoding in encode(batch)
        ]
        return pa.array(token_ids, pa.list_(pa.uint32()))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points, with one entry per UTF-8 byte offset including the end offset."""
    byte_classes = _BYTE_CLASSES[data]
    previous = byte_classes[:-1]
    current = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (current == _SPACE) & (previous != _SPACE) | (
        current == _STOP
    ) & (previous == _ALPHANUMERIC)
    # The previous character may be multi-byte whitespace if it has one of these lead bytes.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_boundary
