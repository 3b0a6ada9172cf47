"""Joins and aggregations for tables with skewed keys."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = str | Sequence[str]

# Bloom filter size in 64-bit words: about 50 MB when broadcast, with few false positives up to ten million keys.
BLOOM_FILTER_WORDS = 1 << 21

# Limits the rows a task deduplicates at once: 50,000 at Spark's default batch size.
_BATCHES_PER_CHUNK = 5


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to `lookup_df`, which has few rows per key.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution splits the
    skewed partitions of `df`, but only if the join has its own shuffles. A plain join on the key would
    share its partitioning with an adjacent aggregation, preventing the split. Null-safe equality
    partitions by expressions other than the key itself, which keeps the join splittable. It also
    means that null keys match each other, as in a `groupBy`.
    """
    key_aliases = {name: f"_other_{name}" for name in _key_columns(key)}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    if how == "inner":
        # Spark underestimates exploded rows and might broadcast them in an inner join. It does not rewrite
        # an outer join whose filter references both sides, so only `lookup_df` can be broadcast.
        flagged_df = lookup_df.withColumnsRenamed(key_aliases).withColumn(
            "_found", F.lit(True)
        )
        joined_df = df.join(flagged_df, F.expr(join_condition), "left").where(
            f"coalesce(_found AND {join_condition}, false)"
        )
    else:
        joined_df = df.join(
            lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
        )
    return joined_df.drop("_found", *key_aliases.values())


def semi_join(df: DataFrame, lookup_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key occurs in `lookup_df`, which should have few rows per key."""
    return lookup_join(df, lookup_df.select(_key_columns(key)), key, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key does not occur in `lookup_df`, which should have few rows per key."""
    return lookup_join(df, lookup_df.select(_key_columns(key)), key, "left_anti")


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, key: Key, flag_col: str
) -> DataFrame:
    """Add a column indicating whether the row's key occurs in `lookup_df`, whose keys must be unique."""
    return lookup_join(
        df, lookup_df.select(*_key_columns(key), F.lit(True).alias(flag_col)), key
    ).fillna({flag_col: False})


def with_bloom_match_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a column that is true if the row's key occurs in `lookup_df`. False positives are possible.

    `df` is never shuffled: `lookup_df` is broadcast as a Bloom filter of bounded size.
    """
    word_index = F.expr(f"pmod(shiftright(xxhash64(`{key}`), 6), {BLOOM_FILTER_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bloom_df = F.broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    might_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return (
        df.join(bloom_df, word_index == F.col("_word"), "left")
        .withColumn(flag_col, might_match)
        .drop("_word", "_bits")
    )


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an IN predicate. Faster to construct than `isin` for thousands of integers."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return F.expr(f"`{column}` IN ({in_list})" if in_list else "false")


def with_child_count(
    parents_df: DataFrame, children_df: DataFrame, key: Key, count_col: str
) -> DataFrame:
    """Add a column with the number of rows in `children_df` that match the parent's key."""
    return lookup_join(
        parents_df,
        children_df.groupBy(_key_columns(key)).agg(F.count("*").alias(count_col)),
        key,
    ).fillna({count_col: 0})


def upsert(existing_df: DataFrame, updates_df: DataFrame, key: Key) -> DataFrame:
    """Return all rows of `updates_df`, plus the rows of `existing_df` whose key has no update."""
    return anti_join(existing_df, updates_df, key).unionByName(updates_df)


def latest_per_key(
    df: DataFrame, key: Key, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest `order_by` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in _key_columns(key)]
    latest_df = df.groupBy(_key_columns(key)).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*_key_columns(key), "_winner.*").select(df.columns)


def deduplicate_locally(df: DataFrame, key: Key, order_by: str) -> DataFrame:
    """Deduplicate by key within each chunk of a partition, without a shuffle. Duplicates may remain across chunks.

    A row with the greatest `order_by` per key is always kept. This reduces hot keys before a streaming join, where
    Spark neither splits skewed partitions nor allows a second aggregation.
    """
    key_cols = _key_columns(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            sorted_chunk = pa.Table.from_batches(chunk).sort_by(
                [(order_by, "descending")]
            )
            indexed_keys = sorted_chunk.select(key_cols).append_column(
                "_place", pa.array(np.arange(len(sorted_chunk)))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_place", "min")])
            yield from sorted_chunk.take(first_indices["_place_min"]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by the smallest value."""
    return F.min_by(
        value_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)),
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def unnest(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of structs into one row per struct, replacing the array column with the struct fields.

    For a bare column, Spark infers a filter on empty arrays and evaluates the column a second time
    for it. Wrapping the column in any expression prevents this.
    """
    return df.select("*", F.inline(F.coalesce(array_col, F.array()))).drop(array_col)
