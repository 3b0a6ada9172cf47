"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram in every labelled text. The model is a language-by-bucket matrix whose size is
independent of the corpus size. The matrix is broadcast, so scoring requires no shuffle.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.llm.batches import (
    PerWorker,
    lengths_to_offsets,
    split_text_batches,
    utf8_texts,
)
from courseloom.llm.frames import select_texts

UNDETERMINED = "und"
# Caps the broadcast matrix at 64 MB, or 256 languages with the default bucket count.
MAX_MATRIX_CELLS = 1 << 24

_WINDOW_CHARACTERS = 1 << 16
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher for character n-grams of words (lower-cased runs of letters), including word boundaries."""

    longest: int = 4
    bucket_bits: int = 16

    def sparse_counts(
        self, batch: pa.RecordBatch, letters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield partial (row, bucket, count) arrays, sorted by row, that sum to the sparse count matrix."""
        texts = [f" {text.decode(errors='replace')} " for text in utf8_texts(batch)]
        offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer(
            ("".join(texts) + " " * self.longest).encode("utf-32-le"), "<u4"
        )
        for start in range(0, offsets[-1], _WINDOW_CHARACTERS):
            size = min(_WINDOW_CHARACTERS, offsets[-1] - start)
            rows = np.arange(len(texts)).repeat(
                np.diff(offsets.clip(start, start + size))
            )
            window = letters[code_points[start : start + size + self.longest]]
            cells = [
                (rows << self.bucket_bits | buckets)[in_word]
                for buckets, in_word in self._buckets(window, size)
            ]
            cells, counts = np.unique(np.concatenate(cells), return_counts=True)
            if len(cells):
                yield cells >> self.bucket_bits, cells & (
                    (1 << self.bucket_bits) - 1
                ), counts

    def _buckets(
        self, window: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket at each start position and a mask of n-grams within one word."""
        is_letter = window != 0
        hashes = np.ones(size, np.uint32)
        in_word = is_letter[:size]
        for offset in range(self.longest):
            hashes = (
                (hashes ^ (hashes >> 15)) + window[offset : offset + size]
            ) * _GOLDEN_RATIO
            if offset == 1:
                in_word = in_word | is_letter[1 : size + 1]
            elif offset > 1:
                in_word = in_word & is_letter[offset - 1 : offset - 1 + size]
            yield hashes >> (32 - self.bucket_bits), in_word


@dataclass(frozen=True)
class LanguageClassifier:
    languages: list[str]
    hasher: NgramHasher
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_classifier(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageClassifier:
    """Train a classifier on the full `text` of all rows with a non-null `lang`. Rows are not deduplicated.

    Raises ValueError if the matrix would exceed `MAX_MATRIX_CELLS`; use fewer buckets in that case.
    """
    train_df = (
        select_texts(docs, "lang").drop("doc_id").where(F.col("lang").isNotNull())
    )
    max_languages = MAX_MATRIX_CELLS >> hasher.bucket_bits
    doc_counts = dict(
        train_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer than 2^{hasher.bucket_bits} buckets"
        )

    languages = list(doc_counts)
    letters = PerWorker(docs.sparkSession, _build_lowercase_table)
    counts_df = train_df.mapInArrow(
        partial(_count_ngrams, languages, hasher, letters), "cell long, count long"
    )
    cell_counts = counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), 1 << hasher.bucket_bits))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    smoothed = counts + smoothing
    # Ignore buckets unseen in training; smoothing would otherwise favour the language with the least data.
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) * counts.any(
        axis=0
    )
    return LanguageClassifier(
        languages,
        hasher,
        np.log(list(doc_counts.values())),
        log_probs.astype(np.float32),
    )


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Classify each row's full text, returning `doc_id`, `lang_pred` and its posterior probability as `score`.

    Returns `und` with score 0 if the text is null or has no letters, or if the classifier has no languages. Ties
    go to the language that sorts first. Keeps duplicates and ignores other columns. Empty input returns no rows.
    """
    spark = docs.sparkSession
    matrix = spark.sparkContext.broadcast(classifier.log_probabilities)
    letters = PerWorker(spark, _build_lowercase_table)
    classify = partial(
        _classify,
        classifier.languages,
        classifier.hasher,
        classifier.log_priors,
        matrix,
        letters,
    )
    return select_texts(docs).mapInArrow(
        classify, "doc_id long, lang_pred string, score double"
    )


def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and everything else to zero."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )


def _count_ngrams(
    languages: list[str],
    hasher: NgramHasher,
    letters: PerWorker,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(languages) << hasher.bucket_bits, np.int64)
    for batch in split_text_batches(batches):
        language_ids = (
            pc.index_in(batch["lang"], value_set=pa.array(languages))
            .to_numpy()
            .astype(np.int64)
        )
        for rows, buckets, counts in hasher.sparse_counts(batch, letters.get()):
            np.add.at(
                totals, language_ids[rows] << hasher.bucket_bits | buckets, counts
            )
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "count": totals[cells]})


def _classify(
    languages: list[str],
    hasher: NgramHasher,
    log_priors: np.ndarray,
    matrix: Broadcast,
    letters: PerWorker,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*languages, UNDETERMINED])
    for batch in split_text_batches(batches):
        log_scores = np.tile(log_priors, (len(batch), 1))
        has_letter = np.zeros(len(batch), bool)
        for rows, buckets, counts in hasher.sparse_counts(batch, letters.get()):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            has_letter[rows[starts]] = True
            for language_id, log_probs in enumerate(matrix.value):
                log_scores[rows[starts], language_id] += np.add.reduceat(
                    log_probs[buckets] * counts, starts
                )

        predictions = np.full(len(batch), len(languages))
        score = np.zeros(len(batch))
        if languages:
            log_scores = log_scores[has_letter]
            predictions[has_letter] = log_scores.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                log_scores - log_scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(predictions),
                "score": score,
            }
        )
