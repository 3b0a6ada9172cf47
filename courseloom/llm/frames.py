"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, non-null `text` and `extra_cols` to avoid name collisions with output columns."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def row_hash() -> Column:
    """Hash `doc_id` and `text` to distinguish rows with null or duplicate IDs. Rows equal in both share a hash."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def bounded_sample(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` out of `total_rows` distinct rows."""
    sample_hash = F.xxhash64(*df.columns, F.lit("sample"))
    candidates_df = df.where(
        F.pmod(sample_hash, F.lit(max(1, total_rows // (2 * max_rows)))) == 0
    )
    return candidates_df.orderBy(sample_hash).limit(max_rows)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
