"""Save incoming batches of course updates, committing each batch atomically.

A row with a null name rolls back its whole batch. A row with a null code is quarantined on its own. For
each code, the last committed row in UPDATE_ORDER fully replaces the stored course.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions.times import truncate_to_seconds
from courseloom.operators.keyed import (
    with_child_count,
    latest_per_key,
    lookup_join,
    anti_join,
)
from courseloom.schemas import COURSE_FIELDS, COURSES, SCHEMAS
from courseloom.sources.store import Changes, Snapshot, Store, Upsert
from courseloom.sources.tables import require_columns

REJECTED_UPDATES = "refused_course_updates"

UPDATE_ORDER = ("saved_at", "update_id")
UPDATE_COLUMNS = SCHEMAS["course_updates"].fieldNames()


def row_validation_error() -> Column:
    """Return an update's row-level validation error, or null if it is valid."""
    return F.when(F.col("degree_course_name").isNull(), "null_name").when(
        F.col(COURSES.key).isNull(), "null_code"
    )


def _validate_updates(updates: DataFrame) -> DataFrame:
    """Add each row's rejection `reason` (null if accepted) and the id of the responsible update as `caused_by`."""
    require_columns(updates, "course_updates")
    null_name_rows = updates.where(F.col("degree_course_name").isNull())
    failed_batches = null_name_rows.groupBy("batch_id").agg(
        F.min("update_id").alias("spoilt_by")
    )
    is_rolled_back = row_validation_error().isNull() & F.col("spoilt_by").isNotNull()
    return lookup_join(updates, failed_batches, "batch_id").select(
        *UPDATE_COLUMNS,
        F.when(is_rolled_back, "batch_rolled_back")
        .otherwise(row_validation_error())
        .alias("reason"),
        F.when(is_rolled_back, F.col("spoilt_by"))
        .otherwise(F.col("update_id"))
        .alias("caused_by"),
    )


def get_committed_updates(updates: DataFrame) -> DataFrame:
    """Return the rows that pass row and batch validation, without deduplicating them."""
    return (
        _validate_updates(updates)
        .where(F.col("reason").isNull())
        .select(UPDATE_COLUMNS)
    )


def get_latest_updates(committed: DataFrame) -> DataFrame:
    return latest_per_key(committed, COURSES.key, UPDATE_ORDER)


def build_course_upsert(latest_updates: DataFrame) -> Changes:
    """Build the upsert for these updates, which must be unique by course code."""
    rows = latest_updates.select(
        *COURSE_FIELDS, truncate_to_seconds("saved_at").alias("last_updated")
    )
    return {COURSES.name: Upsert(rows, [COURSES.key])}


def quarantine_rejected_updates(updates: DataFrame) -> Changes:
    """Build the upsert that quarantines rejected rows, with all their columns and the rejection reason."""
    return {
        REJECTED_UPDATES: Upsert(
            _validate_updates(updates).where(F.col("reason").isNotNull()).distinct(),
            ["update_id"],
        )
    }


def save_updates(store: Store, updates: DataFrame) -> Snapshot:
    """Save the committed batches and quarantine the rest, in a single store commit."""
    changes = {
        **build_course_upsert(get_latest_updates(get_committed_updates(updates))),
        **quarantine_rejected_updates(updates),
    }
    return store.commit(store.current(), changes)


def build_commit_log(updates: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each batch's commit state and how many of its rows insert or replace a course."""
    has_null_name = F.col("degree_course_name").isNull().alias("nameless")
    is_rolled_back = F.some("nameless")
    batches = (
        updates.select(
            "batch_id",
            *UPDATE_ORDER,
            F.col(COURSES.key).isNotNull().alias("has_code"),
            has_null_name,
        )
        .distinct()
        .groupBy("batch_id")
        .agg(
            F.max("saved_at").alias("saved_at"),
            F.when(is_rolled_back, "rolled_back").otherwise("committed").alias("state"),
            F.count("*").alias("rows_offered"),
            F.when(is_rolled_back, 0)
            .otherwise(F.count_if("has_code"))
            .alias("rows_saved"),
        )
    )
    first_writes = get_committed_updates(updates).groupBy(COURSES.key)
    first_writes = first_writes.agg(
        F.min_by("batch_id", F.struct(*UPDATE_ORDER)).alias("batch_id")
    )
    commit_log = with_child_count(
        batches,
        anti_join(first_writes, courses, COURSES.key),
        "batch_id",
        "rows_inserted",
    )
    return commit_log.withColumn(
        "rows_replaced", F.col("rows_saved") - F.col("rows_inserted")
    )


def find_duplicate_update_keys(updates: DataFrame) -> DataFrame:
    """Return the course codes with multiple updates, committed or not, and their number of distinct variants."""
    keyed_updates = updates.where(F.col(COURSES.key).isNotNull())
    duplicates = (
        keyed_updates.select(COURSES.key, "batch_id", *UPDATE_ORDER)
        .distinct()
        .groupBy(COURSES.key, "batch_id")
        .agg(F.count("*").alias("rows"), F.max(F.struct(*UPDATE_ORDER)).alias("last"))
        .groupBy(COURSES.key)
        .agg(
            F.sum("rows").alias("offers"),
            F.count("*").alias("batches"),
            F.max("rows").alias("most_in_one_batch"),
            F.max("last")["update_id"].alias("last_update_id"),
        )
        .where(F.col("offers") > 1)
    )
    counts = with_child_count(
        duplicates,
        keyed_updates.select(*COURSE_FIELDS).distinct(),
        COURSES.key,
        "variants",
    )
    return counts.select(
        COURSES.key,
        "offers",
        "batches",
        "most_in_one_batch",
        "variants",
        "last_update_id",
    )
