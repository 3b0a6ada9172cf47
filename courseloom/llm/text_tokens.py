"""Vectorised tokenisation of texts into words, quote marks and newlines, without a Python object per token.

A word is a run of letters and digits in any script. Symbols that mask letters, as in "d*nce", are part
of the word if they have a letter or digit on both sides.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courseloom.llm.batches import binary_column, iter_text_chunks, utf8_texts

QUOTE_MARKS = '"“”„«»'
MASKING_SIGNS = "*@$!"

_OTHER, _LETTER, _SIGN, _MARK = range(4)
# Small enough to fit in the CPU cache.
_SLICE_BYTES = 1 << 16


def tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the batch's lower-cased tokens and each token's row index. A newline token is appended to every text."""
    texts = utf8_texts(batch)
    char_class_table = _build_char_class_table()
    chunks = iter_text_chunks(b"\n".join([*texts, b""]), _SLICE_BYTES)
    tokens = pa.concat_arrays(
        [
            _split_tokens(chunk.decode(errors="replace").lower(), char_class_table)
            for chunk in chunks
        ]
    )
    tokens = tokens.dictionary_encode()

    last_line_indices = np.cumsum([text.count(b"\n") + 1 for text in texts]) - 1
    last_token_indices = np.flatnonzero(token_isin(tokens, ["\n"]))[last_line_indices]
    return tokens, np.arange(len(texts)).repeat(np.diff(last_token_indices, prepend=-1))


def token_isin(tokens: pa.DictionaryArray, words: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(tokens.dictionary, value_set=pa.array(words))).take(
        tokens.indices.to_numpy()
    )


def _build_char_class_table() -> np.ndarray:
    char_classes = np.strings.isalnum(
        np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    ) * np.uint8(_LETTER)
    char_classes[list(map(ord, MASKING_SIGNS))] = _SIGN
    char_classes[list(map(ord, QUOTE_MARKS + "\n"))] = _MARK
    return char_classes


def _split_tokens(text: str, char_class_table: np.ndarray) -> pa.Array:
    classes = char_class_table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    starts = np.flatnonzero(
        np.append(True, classes[1:] != classes[:-1]) | (classes == _MARK)
    )
    classes = classes[starts]

    masked_runs = 1 + np.flatnonzero(
        (classes[:-2] == _LETTER) & (classes[1:-1] == _SIGN) & (classes[2:] == _LETTER)
    )
    starts, classes = (
        np.delete(values, np.append(masked_runs, masked_runs + 1))
        for values in (starts, classes)
    )

    utf8 = np.frombuffer(text.encode(), np.uint8)
    byte_offsets = np.flatnonzero(utf8 & 0xC0 != 0x80)
    runs = binary_column(utf8, np.append(byte_offsets[starts], len(utf8)))
    return runs.filter(pa.array((classes == _LETTER) | (classes == _MARK))).view(
        pa.string()
    )
