"""Queries that replay a full table through a streaming job in several batches, restarting the job between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans.sites import Sites
from courseloom.queries.workspace import create_store
from courseloom.schemas import COURSES
from courseloom.sources.store import BUCKET_COLUMN
from courseloom.sources.tables import Tables
from courseloom.streaming import courses, fetches, page_versions, rankings
from courseloom.streaming.inbox import replay


def stream_refresh_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the course table from a stream of captures and return it with each course's source and tag."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    replay(
        tables,
        "page_captures",
        partial(courses.follow_captures, store, Sites.of(tables)),
    )
    snapshot = store.current()
    with_origins = snapshot[COURSES.name].join(
        snapshot[courses.COURSE_ORIGINS], COURSES.key
    )
    return with_origins.select("source_name", "tag", *COURSES.columns)


def stream_upsert_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of updates that includes late and duplicate rows, and return the course table."""
    tables = Tables(spark, data_dir)
    store = create_store(tables, COURSES)
    replay(tables, "course_updates", partial(courses.follow_updates, store))
    return store.current()[COURSES.name]


def stream_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses per area before and after a stream of updates that moves courses between areas."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    replay(
        tables,
        "course_updates",
        partial(courses.follow_area_counts, store, tables["degree_courses"]),
    )
    return store.current()[courses.AREA_COUNTS]


def stream_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each university's world rank and rank changes from a stream of JSON records."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    replay(tables, "university_records", partial(rankings.follow_rankings, store))
    return store.current()[rankings.RANK_STANDINGS].drop("last_record", BUCKET_COLUMN)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures and response times per host and day from a stream of captures."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    replay(tables, "page_captures", partial(fetches.follow_health, store))
    return store.current()[fetches.FETCH_HEALTH]


def stream_crawl_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise a stream of captures into visits per host, reporting violations of the one-second crawl delay."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    replay(tables, "page_captures", partial(fetches.follow_visits, store))
    return store.current()[fetches.CRAWL_VISITS].drop(BUCKET_COLUMN)


def stream_new_page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of captures by page and content. Each page version's body is written exactly once."""
    tables = Tables(spark, data_dir)
    store = create_store(tables)
    replay(
        tables,
        "page_captures",
        partial(page_versions.follow_versions, store, f"{store.root}/new_pages"),
    )
    versions = store.current()[page_versions.PAGE_VERSIONS]
    return versions.select(
        "first_capture_id",
        "url",
        "first_seen_at",
        "last_seen_at",
        "captures",
        "html_length",
    )
