"""Approximate nearest-neighbour search for texts, using the Jaccard similarity of character trigrams.

Each band sorts the texts by their smallest trigram hashes (LSH Forest, Bawa et al., 2005). Two texts with
similarity s share their first n hashes with probability of about s^n, so the most similar texts tend to be
adjacent. Exact similarity is computed only for adjacent texts, giving one pair per text and band regardless of
bucket size. The same approximation applies at every input size.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType

from courseloom.functions.text import character_ngrams
from courseloom.operators.keyed import latest_per_key
from courseloom.sources.scratch import materialise

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NGRAM_SIZE = 3
BANDS = 32
HASHES_PER_BAND = 8

_NEIGHBOURS_SCHEMA = pa.schema(
    {"text": "string", "partner": "string", "bucket": "int64", "border": "int32"}
)


def _pair_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each text with the previous one in its bucket.

    Partition n also emits its first and last rows, with `border` set to 2n and 2n + 1.
    """

    def mark_boundary(row: pa.RecordBatch, side: int) -> pa.RecordBatch:
        (record,) = row.to_pylist()
        return pa.RecordBatch.from_pylist(
            [record | {"border": 2 * record["slice"] + side}], _NEIGHBOURS_SCHEMA
        )

    last_row = None
    for batch in filter(len, batches):
        if last_row is None:
            yield mark_boundary(batch[:1], 0)
        table = pa.Table.from_batches(
            [batch] if last_row is None else [last_row, batch]
        )
        texts = table["text"]
        buckets = table["bucket"]
        nulls = pa.nulls(len(table) - 1)
        pairs = pa.table(
            [texts[1:], texts[:-1], nulls, nulls], schema=_NEIGHBOURS_SCHEMA
        )
        yield from pairs.filter(pc.equal(buckets[1:], buckets[:-1])).to_batches()
        last_row = batch[-1:]
    if last_row is not None:
        yield mark_boundary(last_row, 1)


def _pair_adjacent_texts(bucketed: DataFrame) -> DataFrame:
    """Pair each `text` with the preceding `partner` in its `bucket`, ordering by all columns (`bucket` first).

    Rows are sorted once, in evenly sized range partitions, so a skewed bucket spans as many tasks as it needs.
    """
    ordered = bucketed.repartitionByRange(*bucketed.columns).sortWithinPartitions(
        *bucketed.columns
    )
    partitioned = ordered.select(
        "bucket", "text", F.spark_partition_id().alias("slice")
    )
    pairs = materialise(
        partitioned.mapInArrow(
            _pair_within_partition, from_arrow_schema(_NEIGHBOURS_SCHEMA)
        )
    )
    boundary = F.col("border")
    previous_text = F.lag("text").over(Window.partitionBy("bucket").orderBy(boundary))
    boundary_pairs = (
        pairs.where(boundary.isNotNull())
        .withColumn("partner", previous_text)
        .where(boundary % 2 == 0)
    )
    return (
        pairs.where(boundary.isNull())
        .union(boundary_pairs.dropna(subset="partner"))
        .select("text", "partner")
    )


def candidate_pairs(texts: DataFrame, bands: int = BANDS) -> DataFrame:
    """Return the adjacent pairs of each band, with `text` < `partner`; at most `bands` pairs per input text."""
    ngrams = texts.hint("rebalance", "text").select(
        "text", character_ngrams("text", NGRAM_SIZE).alias("grams")
    )
    min_hashes = F.slice(
        F.sort_array(F.transform("grams", lambda ngram: F.hash(ngram, "band"))),
        1,
        HASHES_PER_BAND,
    )
    banded = ngrams.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(bands)))
    ).withColumn("least", min_hashes)
    # Pack the band and its minimum hash into one key. Texts with no hashes get a sentinel outside the hash range.
    bucket = F.shiftleft(F.col("band").cast("long"), 33) + F.coalesce(
        F.get("least", 0), F.lit(1 << 31)
    )
    # Break ties between equal signatures by n-gram count, then by a hash that varies per band.
    bucketed = banded.select(
        bucket.alias("bucket"), "least", F.size("grams"), F.hash("text", "band"), "text"
    )

    pair_cols = F.least("text", "partner").alias("text"), F.greatest(
        "text", "partner"
    ).alias("partner")
    return _pair_adjacent_texts(
        bucketed.toDF("bucket", "least", "size", "drawn", "text")
    ).select(*pair_cols)


def _jaccard(texts: pa.Array, partners: pa.Array) -> pa.Array:
    """Compute the exact Jaccard similarity of each pair in a batch, or null if neither text has an n-gram."""
    num_pairs = len(texts)
    all_texts = texts.to_pylist() + partners.to_pylist()
    code_points = np.frombuffer(
        "".join([*all_texts, " " * NGRAM_SIZE]).encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    lengths = np.fromiter(map(len, all_texts), np.int64)
    # The texts of pair n get IDs 2n and 2n + 1.
    text_ids = np.repeat(
        np.append(2 * np.arange(num_pairs), 2 * np.arange(num_pairs) + 1), lengths
    )
    in_bounds = np.arange(len(text_ids)) + NGRAM_SIZE <= np.repeat(
        np.cumsum(lengths), lengths
    )
    # A code point takes 21 bits, so a trigram packs losslessly into an int64.
    ngrams = sum(
        code_points[i : i + len(text_ids)] << 21 * i for i in range(NGRAM_SIZE)
    )[in_bounds]
    ngram_keys = np.sort(
        text_ids[in_bounds]
        + (
            pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
            << 32
        )
    )
    ngram_keys = ngram_keys[np.diff(ngram_keys, prepend=-1) > 0] >> 1

    pair_ids = ngram_keys & 0x7FFFFFFF
    is_shared = np.diff(ngram_keys, prepend=-1) == 0
    intersection, union = (
        np.bincount(pair_ids[mask], minlength=num_pairs)
        for mask in (is_shared, ~is_shared)
    )
    return pa.array(intersection / np.maximum(union, 1), mask=union == 0)


def nearest_texts(
    texts: DataFrame, min_similarity: float, bands: int = BANDS
) -> DataFrame:
    """Return the best `partner` found for each distinct `text`, with its exact `similarity`.

    Texts with no candidate reaching `min_similarity` are dropped. Increasing `bands` improves recall.
    """
    similarity = F.arrow_udf(_jaccard, DoubleType())("text", "partner")
    scored = candidate_pairs(texts, bands).withColumn("similarity", similarity)
    # Pass the similarity through stack() too, or Spark would evaluate the UDF again for the filter.
    symmetric_pairs = scored.selectExpr(
        "stack(2, text, partner, similarity, partner, text, similarity)"
    )
    matches = symmetric_pairs.toDF(*scored.columns).where(
        F.col("similarity") >= min_similarity
    )
    return latest_per_key(matches, "text", ["similarity", "partner"])
