"""Deduplicate courses that earlier runs stored under different codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.text import clean_text
from courseloom.operators.keyed import lookup_join, anti_join
from courseloom.plans.course_views import with_child_counts
from courseloom.schemas import COURSES, MODULES, REQUIREMENTS
from courseloom.sources.scratch import materialise, temporary_tables
from courseloom.sources.store import Snapshot, Store

# Table mapping every code ever removed by compaction to its current surviving code.
MERGED_CODES = "merged_course_codes"


def find_duplicate_courses(courses: DataFrame) -> DataFrame:
    """The `removed_code` and `stored_at` time of each copy, with the `degree_course_code` of the newest one."""
    dedup_key = [
        "university_id",
        "degree_course_type",
        "website_course",
        "cleaned_name",
    ]
    cleaned = courses.withColumn("cleaned_name", clean_text("degree_course_name"))
    survivor_code = F.max(F.struct("last_updated", COURSES.key))[COURSES.key]
    groups = cleaned.groupBy(dedup_key).agg(
        survivor_code.alias("survivor"), F.count("*").alias("size")
    )
    return (
        lookup_join(cleaned, groups.where(F.col("size") > 1), dedup_key, "inner")
        .where(~F.col(COURSES.key).eqNullSafe(F.col("survivor")))
        .select(COURSES.key, "last_updated", "survivor")
        .toDF("removed_code", "stored_at", COURSES.key)
    )


def _remap_course_codes(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    code_mapping = duplicates.select("removed_code", COURSES.key).toDF(
        COURSES.key, "survivor"
    )
    joined = lookup_join(df, code_mapping, COURSES.key)
    return joined.withColumn(COURSES.key, F.coalesce("survivor", COURSES.key)).drop(
        "survivor"
    )


def compact(store: Store) -> Snapshot:
    """Remove duplicate courses and reassign their modules and requirements to the survivors in a single commit."""
    snapshot = store.open()
    with temporary_tables(store.spark):
        duplicates = materialise(find_duplicate_courses(snapshot[COURSES.name]))
        removed_codes = duplicates.select(F.col("removed_code").alias(COURSES.key))
        changes = {
            COURSES.name: anti_join(snapshot[COURSES.name], removed_codes, COURSES.key),
            MODULES.name: _remap_course_codes(snapshot[MODULES.name], duplicates),
            REQUIREMENTS.name: _remap_course_codes(
                snapshot[REQUIREMENTS.name], duplicates
            ),
            MERGED_CODES: _remap_course_codes(
                snapshot.read_or_empty(MERGED_CODES, duplicates.schema), duplicates
            ).unionByName(duplicates),
        }
        return store.commit(snapshot, changes)


def describe_survivors(snapshot: Snapshot) -> DataFrame:
    """Return the original row count, earliest stored time and child counts for each course in a compacted store."""
    merge_stats = snapshot[MERGED_CODES].groupBy(COURSES.key)
    merge_stats = merge_stats.agg(
        F.count("*").alias("merged"), F.min("stored_at").alias("since")
    )
    survivors = lookup_join(snapshot[COURSES.name], merge_stats, COURSES.key).select(
        COURSES.key,
        (F.zeroifnull("merged") + 1).alias("copies"),
        F.least("since", "last_updated").alias("first_stored_at"),
    )
    return with_child_counts(survivors, snapshot)
