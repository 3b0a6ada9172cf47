"""Catalogue write operations: initialisation, reset, upserts, history and compaction."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.functions.times import to_utc
from courseloom.operators.keyed import with_match_flag, union_all
from courseloom.plans import (
    compaction,
    course_history,
    integrity,
    retirement,
    universities,
    updates,
)
from courseloom.plans.sites import Sites
from courseloom.queries.workspace import RUN_TIME, create_store, write_tables
from courseloom.schemas import CATALOGUE, COURSES, MODULES, REQUIREMENTS, UNIVERSITIES
from courseloom.sources.scratch import materialise
from courseloom.sources.tables import Tables

MIDYEAR = datetime(2025, 7, 1, tzinfo=UTC)


def init_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing tables to a store with only universities and courses, then reopen it and describe its schemas."""
    store = create_store(Tables(spark, data_dir), UNIVERSITIES, COURSES)
    store.open()
    return integrity.describe_table_schemas(store.open())


def reset_catalogue(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Back up and truncate the store, then summarise the backup and the live tables."""
    store = create_store(Tables(spark, data_dir), *CATALOGUE)
    backup_name = store.reset(run_time)
    snapshots = {backup_name: store.backup(backup_name), "current": store.current()}
    return union_all(
        integrity.summarise_tables(snapshot).select(
            F.lit(name).alias("state_name"), "*"
        )
        for name, snapshot in snapshots.items()
    )


def register_universities(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the university described by each active source and return the university table."""
    tables = Tables(spark, data_dir)
    store = create_store(tables, UNIVERSITIES)
    return universities.save_source_universities(store, Sites.of(tables), run_time)[
        UNIVERSITIES.name
    ]


def upsert_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid JSON record for each ID and return the university table."""
    tables = Tables(spark, data_dir)
    return universities.save_records(
        create_store(tables, UNIVERSITIES), tables["university_records"]
    )[UNIVERSITIES.name]


def upsert_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each update batch atomically and return the course table."""
    tables = Tables(spark, data_dir)
    batches = tables.checked("course_updates")
    return updates.save_updates(create_store(tables, COURSES), batches)[COURSES.name]


def batch_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each update batch commits or rolls back, and how many courses it inserts and replaces."""
    tables = Tables(spark, data_dir)
    return updates.build_commit_log(tables["course_updates"], tables["degree_courses"])


def catalogue_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-course, column-level change feed from the updates for downstream consumers."""
    tables = Tables(spark, data_dir)
    return course_history.build_change_feed(
        tables["degree_courses"], tables["course_updates"]
    )


def course_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every course version with its validity period (SCD Type 2), as upserts overwrite history."""
    tables = Tables(spark, data_dir)
    versions = course_history.build_course_versions(
        tables["degree_courses"], tables["course_updates"]
    )
    return write_tables(tables, {course_history.COURSE_VERSIONS: versions})[
        course_history.COURSE_VERSIONS
    ]


def catalogue_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = MIDYEAR
) -> DataFrame:
    """Commit the updates before and after `as_of` as two store versions, then time travel to the earlier one."""
    tables = Tables(spark, data_dir)
    snapshot, _ = course_history.save_updates_by_period(
        create_store(tables, COURSES), tables["course_updates"], [as_of]
    )
    later_updates = updates.get_committed_updates(tables["course_updates"]).where(
        F.col("saved_at") >= to_utc(as_of)
    )
    return with_match_flag(
        snapshot[COURSES.name],
        later_updates.select(COURSES.key).distinct(),
        COURSES.key,
        "replaced_later",
    )


def compact_accumulated_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate courses left by reruns, reassign their child rows, and summarise the surviving records."""
    store = create_store(Tables(spark, data_dir), COURSES, MODULES, REQUIREMENTS)
    return compaction.describe_survivors(compaction.compact(store))


def retire_withdrawn_courses(
    spark: SparkSession, data_dir: str, recent_captures: int = 2
) -> DataFrame:
    """Archive courses that their sites no longer list and return each course's retirement status."""
    tables = Tables(spark, data_dir)
    link_status = materialise(
        retirement.get_link_listing_status(
            Sites.of(tables), tables["page_captures"], recent_captures
        )
    )
    return retirement.get_retirement_status(
        retirement.archive_delisted_courses(
            create_store(tables, *retirement.ARCHIVE_TABLES), link_status
        ),
        link_status,
    )
