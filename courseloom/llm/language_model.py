"""Perplexity scoring with an interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998).

The model stores every training n-gram without pruning. Orders are counted from highest to lowest, with one pass
over the texts per order, and each n-gram is shuffled as a single hash. This is enough to compute the counts of
*distinct* higher-order n-grams that smoothing needs: each occurrence of an n-gram with count c is weighted 1/c,
where c is looked up in the next higher order. Every statistic is therefore a sum by hash that tasks pre-aggregate
before the shuffle, so frequent words and contexts cause no skew across shards.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.llm.batches import mix64, split_text_batches, utf8_texts
from courseloom.llm.frames import select_texts
from courseloom.llm.hash_arrays import (
    PARTIAL_COUNTS_SCHEMA,
    HashArrays,
    aggregate_partial_counts,
    write_hash_arrays,
)
from courseloom.llm.shared_files import MappedFolder, full_uri, make_folder
from courseloom.llm.word_hashes import word_hashes
from courseloom.sources import files
from courseloom.sources.scratch import scratch_folder

# Count columns stored per n-gram. As an event: its raw count and its adjusted count, which is the number of
# distinct preceding words where a higher-order n-gram exists. As a context: the sum of its continuations'
# adjusted counts, and the number of continuations with an adjusted count of 1, 2, and 3 or more.
_COLUMNS = _OCCURRENCES, _ADJUSTED, _TOTAL, _ONES, _TWOS, _MORE = range(6)

_START, _END = mix64(np.array([1, 2], np.uint64))
# Used when an order has too few n-grams to estimate its discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TEXT_BATCH_BYTES = 3 << 20
_WINDOW_TOKENS = 1 << 19


@dataclass(frozen=True)
class _NgramOrder:
    arrays: HashArrays
    # Discounts for adjusted counts of 0, 1, 2, and 3 or more.
    discounts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    orders: tuple[_NgramOrder, ...]
    # Count row for the empty context, whose continuations are all the unigrams.
    root: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.root[_OCCURRENCES])

    @property
    def vocabulary(self) -> int:
        return int(self.root[_ONES:].sum())


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_text_bytes: int = 8 << 20,
) -> LanguageModel:
    """Train on all n-grams of up to `order` tokens, saving to a new shared `folder` or the checkpoint folder.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended; null text has only the end
    token. Rows are not deduplicated. A model trained on empty input assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    texts_df = select_texts(docs).select("text")
    folder = folder or scratch_folder(spark, "ngrams")
    make_folder(spark, folder)
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    shard_bits = max(1, math.ceil(math.log2(total_bytes / shard_text_bytes)))

    orders, longer = [], None
    for length in range(order, 0, -1):
        counts_df = texts_df.mapInArrow(
            partial(_count_ngrams, length, longer, shard_bits), PARTIAL_COUNTS_SCHEMA
        )
        # The name must be unique because workers that fetch the arrays identify them by name only.
        name = f"{length}-grams-{uuid.uuid4().hex}"
        longer, histogram_df = write_hash_arrays(
            counts_df, f"{folder}/{name}", shard_bits, _num_count_columns(longer)
        )
        root, discounts = _summarise(histogram_df)
        orders.insert(
            0, {"arrays": name, "width": longer.width, "discounts": discounts}
        )
    metadata = {"shard_bits": shard_bits, "root": root, "orders": orders}
    files.write_text_atomically(spark, f"{folder}/model.json", json.dumps(metadata))
    return load_language_model(spark, folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
    orders = []
    for order in metadata["orders"]:
        shards = MappedFolder(spark, full_uri(spark, f"{folder}/{order['arrays']}"))
        orders.append(
            _NgramOrder(
                HashArrays(shards, metadata["shard_bits"], order["width"]),
                np.array(order["discounts"]),
            )
        )
    return LanguageModel(tuple(orders), np.array(metadata["root"], float))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text, treating null as empty. Keeps duplicates and ignores other columns.

    Returns `doc_id`, `n_tokens`, `n_known` (seen in training), `score` (the log10 probability) and `perplexity`.
    `base_score` is the log10 probability under an add-one unigram model, a baseline for the gain from context.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored_df = select_texts(docs).mapInArrow(partial(_score, model), schema)
    return scored_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _num_count_columns(longer: HashArrays | None) -> int:
    """Return the number of count columns for an order. The highest order needs no context columns."""
    return len(_COLUMNS) if longer else _TOTAL


def _summarise(histogram_df: DataFrame) -> tuple[list[int], list[float]]:
    """Return an order's aggregate count row, as if all its n-grams shared one context, and its discounts."""
    counts = F.col("counts")
    num_ngrams = F.col("hashes")
    adjusted = counts[_ADJUSTED]
    exprs = [
        counts[_OCCURRENCES],
        adjusted,
        adjusted >= 3,
        *(adjusted == k for k in (1, 2, 3, 4)),
    ]
    sums = histogram_df.agg(
        *(F.sum(expr.cast("long") * num_ngrams) for expr in exprs)
    ).first()
    occurrences, total, num_three_plus, *count_of_counts = (
        value or 0 for value in sums
    )

    discounts = _FALLBACK_DISCOUNTS
    if all(count_of_counts):
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimated = [
            k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        discounts = estimated if min(estimated) > 0 else discounts
    return [occurrences, 0, total, *count_of_counts[:2], num_three_plus], [
        0,
        *discounts,
    ]


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with start and end tokens around each text, and the offsets of the texts."""
    hashes, offsets = word_hashes(utf8_texts(batch))
    tokens = np.insert(
        hashes, offsets.repeat(2)[1:-1], np.tile([_START, _END], len(batch))
    )
    return tokens, offsets + 2 * np.arange(len(offsets))


def _iter_ngram_windows(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield bounded token windows with the hashes of the n-grams ending at each position, one array per length.

    The arrays include one extra position on each side of the window. N-grams that span two texts hash to zero.
    """
    for start in range(0, len(tokens), _WINDOW_TOKENS):
        stop = min(start + _WINDOW_TOKENS, len(tokens))
        unigrams = tokens.take(np.arange(start - order, stop + 1), mode="wrap")
        ngrams = [unigrams]
        while len(ngrams) < order:
            prefixes = np.roll(ngrams[-1], 1)
            ngrams.append(
                (mix64(prefixes) + unigrams) * ((prefixes != 0) & (unigrams != _START))
            )
        yield slice(start, stop), [hashes[order - 1 :] for hashes in ngrams]


def _count_ngrams(
    length: int,
    longer: HashArrays | None,
    shard_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
        for _, ngrams in _iter_ngram_windows(
            _hash_tokens(batch)[0], length + bool(longer)
        ):
            hashes = ngrams[length - 1][1:-1]
            counts = np.zeros((_num_count_columns(longer), len(hashes)), np.float32)
            counts[_OCCURRENCES] = counts[_ADJUSTED] = hashes != _START
            if longer:
                occurrences, adjusted = longer.counts_of(
                    ngrams[length][1:], columns=2
                ).T
                inverse_count = 1 / np.maximum(occurrences, 1)
                counts[_ADJUSTED] *= inverse_count[:-1]
                inverse_count = inverse_count[1:]
                adjusted = adjusted[1:]
                for column, weight in enumerate(
                    [adjusted, adjusted == 1, adjusted == 2, adjusted >= 3], _TOTAL
                ):
                    counts[column] = inverse_count * weight
            yield aggregate_partial_counts(
                hashes[hashes != 0], counts.compress(hashes != 0, axis=1), shard_bits
            )


def _score(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
        tokens, offsets = _hash_tokens(batch)
        unigram_counts, probability = np.empty((2, len(tokens)))
        for window, ngrams in _iter_ngram_windows(tokens, len(model.orders)):
            unigram_counts[window], probability[window] = _predict(model, ngrams)
        base_probability = (unigram_counts + 1) / (
            model.train_tokens + model.vocabulary + 1
        )
        # Start tokens only provide context, so exclude them from the scores.
        starts = offsets[:-1]
        probability[starts] = base_probability[starts] = 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets) - 1,
                "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(base_probability), starts),
                "score": np.add.reduceat(np.log10(probability), starts),
            }
        )


def _predict(
    model: LanguageModel, ngrams: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training count of each token in a window and its probability given the preceding context."""
    probability = np.full(len(ngrams[0]) - 2, 1 / (model.vocabulary + 1))
    context, unigram_counts = model.root[None], None
    for order, hashes in zip(model.orders, ngrams):
        total = context[:, _TOTAL].copy()
        backoff_mass = context[:, _ONES:] @ order.discounts[1:]
        counts = order.arrays.counts_of(hashes[:-1], order.arrays.width)
        adjusted = counts[1:, _ADJUSTED]
        mass = (
            adjusted
            - order.discounts[np.minimum(adjusted, 3).astype(np.intp)]
            + backoff_mass * probability
        )
        np.divide(mass, total, out=probability, where=total > 0)
        context = counts[:-1]
        unigram_counts = (
            counts[1:, _OCCURRENCES].copy()
            if unigram_counts is None
            else unigram_counts
        )
    return unigram_counts, probability
