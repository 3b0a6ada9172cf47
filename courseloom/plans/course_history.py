"""Course version history and change feed, covering the changes that an upsert would overwrite."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions.times import to_utc
from courseloom.operators.keyed import lookup_join, semi_join, anti_join, union_all
from courseloom.operators.sequences import Sequences
from courseloom.plans.updates import (
    UPDATE_ORDER,
    get_committed_updates,
    build_course_upsert,
    get_latest_updates,
)
from courseloom.schemas import COURSE_DETAILS, COURSES
from courseloom.sources.store import Snapshot, Store

COURSE_VERSIONS = "course_versions"


def build_course_versions(courses: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every course version with its validity period (SCD Type 2). No-op updates create no version."""
    details = F.struct(*COURSE_DETAILS).alias("details")
    stored = courses.select(COURSES.key, details)
    committed = (
        get_committed_updates(updates)
        .select(COURSES.key, details, *UPDATE_ORDER)
        .distinct()
    )
    update_keys = updates.select(COURSES.key).distinct()
    # The stored row has a null timestamp, so it sorts before its updates.
    history = union_all(
        [semi_join(stored, update_keys, COURSES.key), committed], fill_missing=True
    )
    versions = (
        Sequences.of(history, [COURSES.key], UPDATE_ORDER)
        .annotate(previous=["details"])
        .where(
            ~F.col("details").eqNullSafe(F.col("previous.details")),
            keep=history.columns,
        )
        .annotate(following=["saved_at"], running_total=F.lit(1))
    )
    without_updates = anti_join(stored, update_keys, COURSES.key).withColumn(
        "running_total", F.lit(1)
    )
    return union_all([versions.rows, without_updates], fill_missing=True).select(
        COURSES.key,
        F.col("running_total").cast("int").alias("version_no"),
        "update_id",
        F.col("saved_at").alias("valid_from"),
        F.col("following.saved_at").alias("valid_to"),
        "details.*",
    )


def build_change_feed(courses: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the net column-level changes for each course that has a committed update."""

    def diff_column(name: str) -> Column:
        old = F.col("stored")[name].cast("string")
        new = F.col(name).cast("string")
        entry = F.struct(
            F.lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), entry)

    stored = courses.select(COURSES.key, F.struct(*COURSE_DETAILS).alias("stored"))
    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.size("changes") > 0, "updated")
        .otherwise("refreshed")
    )
    return (
        lookup_join(
            get_latest_updates(get_committed_updates(updates)), stored, COURSES.key
        )
        .withColumn(
            "changes", F.array_compact(F.array(*map(diff_column, COURSE_DETAILS)))
        )
        .select(COURSES.key, "update_id", change_type.alias("change"), "changes")
    )


def save_updates_by_period(
    store: Store, updates: DataFrame, cutoffs: Sequence[datetime]
) -> list[Snapshot]:
    """Commit one snapshot for the period before each cutoff, and one for the remaining updates.

    Each batch is validated as a whole, even if its rows span a cutoff.
    """
    committed = get_committed_updates(updates)
    period_index = sum(
        ((F.col("saved_at") >= to_utc(cutoff)).cast("int") for cutoff in cutoffs),
        F.lit(0),
    )
    return [
        store.commit(
            store.current(),
            build_course_upsert(
                get_latest_updates(committed.where(period_index == period))
            ),
        )
        for period in range(len(cutoffs) + 1)
    ]
