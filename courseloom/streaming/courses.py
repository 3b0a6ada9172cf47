"""Streaming jobs that keep courses and course counts up to date.

No watermarks are used, so late data is never dropped. The latest row by event time takes
precedence, so results are unaffected by arrival order or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courseloom.functions.captures import GOOD
from courseloom.functions.times import truncate_to_seconds
from courseloom.operators.keyed import deduplicate_locally, union_all
from courseloom.plans.listings import (
    COURSE_IDENTITY,
    LISTING,
    identify,
    read_listing_pages,
    build_source_visits,
    with_course_fields,
)
from courseloom.plans.refresh import quarantine_visit_failures
from courseloom.plans.sites import Sites
from courseloom.plans.statistics import count_by_area
from courseloom.plans.updates import (
    REJECTED_UPDATES,
    UPDATE_ORDER,
    row_validation_error,
    build_course_upsert,
    get_latest_updates,
)
from courseloom.schemas import COURSES
from courseloom.sources.scratch import materialise
from courseloom.sources.store import (
    BUCKET_COLUMN,
    Changes,
    Snapshot,
    Store,
    Upsert,
    with_hash_bucket,
)
from courseloom.streaming.sink import build_store_writer

# The source and listing type that each streamed course came from.
COURSE_ORIGINS = "course_origins"

COURSE_AREAS = "course_areas"
AREA_COUNTS = "area_counts"


def follow_captures(
    store: Store, sites: Sites, captures: DataFrame
) -> DataStreamWriter:
    """Upsert courses from active sources. A course's `last_updated` is the time it was last seen.

    That timestamp is kept in streaming state, so a micro-batch never reads the stored courses. To parse each page
    only once, its errors pass through the same aggregation as an extra item.
    """
    active_sites = sites.running()
    item = F.col("item")

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> Changes:
        last_seen = truncate_to_seconds("last_seen_at").alias("last_updated")
        seen_courses = batch.where(F.col("course").isNotNull()).select(
            "course.*", last_seen
        )
        courses = materialise(with_course_fields(active_sites, seen_courses))
        return {
            COURSES.name: Upsert(courses.select(COURSES.columns), [COURSES.key]),
            COURSE_ORIGINS: Upsert(
                courses.select("source_name", "tag", COURSES.key), [COURSES.key]
            ),
            **quarantine_visit_failures(
                build_source_visits(
                    active_sites,
                    batch.where(F.col("page").isNotNull()).select("page.*"),
                )
            ),
        }

    has_errors = (F.col("outcome") != GOOD) | (F.size("dropped") > 0)
    items = F.explode(
        F.concat("courses", F.array_repeat(F.lit(None), has_errors.cast("int")))
    ).alias("item")
    page_errors = F.when(
        item.isNull(),
        F.struct("capture_id", *LISTING, "fetched_at", "outcome", "dropped"),
    ).alias("page")
    rows = (
        read_listing_pages(active_sites, captures)
        .select("*", items)
        .select(*LISTING, "fetched_at", "item.*", page_errors)
    )
    # All items of a listing are joined to their sources in one task, so deduplicate first to limit hot-key skew.
    rows = deduplicate_locally(
        rows.select("*", "page.capture_id"),
        [*LISTING, "name", "href", "capture_id"],
        "fetched_at",
    )
    course = F.when(F.col("page").isNull(), F.struct(*COURSE_IDENTITY)).alias("course")
    latest_items = (
        identify(active_sites, rows)
        .groupBy(course, "page")
        .agg(F.max("fetched_at").alias("last_seen_at"))
    )
    return build_store_writer(latest_items, store, "captured_courses", build_changes)


def follow_updates(store: Store, updates: DataFrame) -> DataStreamWriter:
    """Upsert courses. An update batch may span micro-batches, so its rows are validated individually."""

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> Changes:
        rejected = batch.where(F.col("reason").isNotNull()).withColumn(
            "caused_by", F.col("update_id")
        )
        return {
            **build_course_upsert(batch.where(F.col("reason").isNull())),
            REJECTED_UPDATES: Upsert(rejected.distinct(), ["update_id"]),
        }

    validated = updates.withColumn("reason", row_validation_error())
    latest_updates = get_latest_updates(validated.where(F.col("reason").isNull()))
    output_stream = latest_updates.unionByName(
        validated.where(F.col("reason").isNotNull())
    )
    return build_store_writer(output_stream, store, "course_updates", build_changes)


def follow_area_counts(
    store: Store, courses: DataFrame, updates: DataFrame
) -> DataStreamWriter:
    """Maintain the course count per area, initialised from `courses`, as updates arrive.

    Counts are incremental: each updated course decrements its previous area and increments its new one.
    """
    if AREA_COUNTS not in (initial_snapshot := store.current()):
        counts = count_by_area(courses).select("course_area", "courses", "courses")
        counts = counts.toDF("course_area", "courses_before", "courses_after")
        areas = with_hash_bucket(
            courses.select(COURSES.key, "course_area"), COURSES.key
        )
        store.commit(initial_snapshot, {COURSE_AREAS: areas, AREA_COUNTS: counts})

    def build_changes(snapshot: Snapshot, batch: DataFrame) -> Changes:
        previous = snapshot.find(
            COURSE_AREAS, batch.schema, batch.select(COURSES.key, BUCKET_COLUMN)
        )
        removed = previous.withColumn("courses_after", F.lit(-1))
        added = batch.withColumn("courses_after", F.lit(1))
        totals = (
            union_all([snapshot[AREA_COUNTS], removed, added], fill_missing=True)
            .groupBy("course_area")
            .agg(
                *(
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("courses_before", "courses_after")
                )
            )
            .where(F.col("courses_before") + F.col("courses_after") > 0)
        )
        return {COURSE_AREAS: Upsert(batch, [COURSES.key]), AREA_COUNTS: totals}

    valid_updates = updates.where(row_validation_error().isNull()).select(
        COURSES.key, "course_area", *UPDATE_ORDER
    )
    area_updates = with_hash_bucket(
        get_latest_updates(valid_updates).drop(*UPDATE_ORDER), COURSES.key
    )
    return build_store_writer(area_updates, store, AREA_COUNTS, build_changes)
