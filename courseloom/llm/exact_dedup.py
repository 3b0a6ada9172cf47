"""Exact deduplication by two-pass Bloom filtering.

The first pass counts text hashes to build a Bloom filter of candidate duplicates. In the second pass, rows
that are not in the filter are guaranteed to be unique and skip the shuffle. Only the candidates are shuffled
and grouped by SHA-256. Partial aggregation reduces large groups before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.llm.bloom import build_bloom_filter
from courseloom.llm.frames import text_or_empty, select_texts
from courseloom.operators.keyed import lookup_join
from courseloom.sources.scratch import materialise


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Map each row to its canonical row: the one with the same text and the largest `doc_id`.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`; other input columns are ignored.
    The full text is compared without normalisation, and null text is treated as empty. Null ids rank last.
    Identical rows are all counted and returned, but at most one is marked `kept`. Empty input produces empty output.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    # Materialise so that the generated row ids stay stable across task retries.
    digests_df = materialise(
        select_texts(docs).select(
            "doc_id", digest, F.monotonically_increasing_id().alias("row")
        )
    )
    hash_col = F.xxhash64("digest")
    is_candidate = build_bloom_filter(digests_df, hash_col, at_least=2).may_hold(
        hash_col
    )

    sort_key = F.struct("doc_id", "row")
    unique_df = digests_df.where(~is_candidate).withColumns(
        {"winner": sort_key, "group_size": F.lit(1).cast("long")}
    )
    candidates_df = digests_df.where(is_candidate)
    groups_df = candidates_df.groupBy("digest").agg(
        F.max(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    return unique_df.unionByName(
        lookup_join(candidates_df, groups_df, "digest")
    ).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as `kept`, with exactly the input columns."""
    hash_col = F.xxhash64(text_or_empty())
    is_candidate = build_bloom_filter(docs, hash_col, at_least=2).may_hold(hash_col)
    groups = docs.where(is_candidate).groupBy(F.sha2(text_or_empty(), 256))
    deduplicated_df = groups.agg(
        F.max_by(F.struct("*"), F.struct("doc_id")).alias("winner")
    ).select("winner.*")
    return docs.where(~is_candidate).union(deduplicated_df)
