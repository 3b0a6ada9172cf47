"""Track listing changes over time and reconcile listings with the stored catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseloom.functions.captures import CAPTURE_ORDER, is_good_capture
from courseloom.functions.text import name_key
from courseloom.functions.times import utc_date
from courseloom.operators.keyed import semi_join, union_all, unnest
from courseloom.operators.sequences import Sequences
from courseloom.plans.listings import (
    FALLBACK,
    LISTING,
    NO_ITEMS,
    PRIMARY,
    identify,
    get_latest_pages,
    join_sources,
    read_listing_pages,
)
from courseloom.plans.sites import Sites
from courseloom.sources.scratch import materialise


def _read_successful_pages(
    sites: Sites, captures: DataFrame, *columns: str
) -> DataFrame:
    pages = read_listing_pages(sites, captures.where(is_good_capture()))
    return pages.select(*LISTING, *CAPTURE_ORDER, *columns).distinct()


def _build_page_sequences(sites: Sites, captures: DataFrame) -> Sequences:
    return Sequences.of(
        _read_successful_pages(sites, captures, "courses"), LISTING, CAPTURE_ORDER
    )


def _get_courses_before_and_after(sites: Sites, transitions: DataFrame) -> DataFrame:
    """Explode the `before` and `after` courses of each transition that changes a listing, flagged by `is_after`."""
    changed = transitions.where(~F.col("before").eqNullSafe(F.col("after")))
    unpivoted = changed.selectExpr(
        "*", "stack(2, false, before, true, after) AS (is_after, side)"
    )
    return identify(
        sites, unnest(unpivoted.drop("before", "after"), "side"), per_tag=False
    )


def diff_consecutive_captures(sites: Sites, captures: DataFrame) -> DataFrame:
    """Return the links added, removed or renamed between consecutive successful captures.

    If a link appears more than once on a page, the name of its first item is used.
    """
    pages = (
        _build_page_sequences(sites, captures)
        .annotate(previous=["capture_id", "courses"])
        .rows
    )
    transitions = pages.where(F.col("previous").isNotNull()).select(
        *LISTING,
        *CAPTURE_ORDER,
        F.col("previous.capture_id").alias("previous_capture_id"),
        F.col("previous.courses").alias("before"),
        F.col("courses").alias("after"),
    )
    group_keys = [
        "source_name",
        "capture_id",
        "website_course",
        "previous_capture_id",
        "fetched_at",
    ]
    old_name = F.col("old_name")
    new_name = F.col("new_name")
    change_type = (
        F.when(old_name.isNull(), "added")
        .when(new_name.isNull(), "removed")
        .otherwise("renamed")
    )
    return (
        _get_courses_before_and_after(sites, transitions)
        .groupBy(*group_keys)
        .agg(
            F.min_by(
                "degree_course_name", F.when(~F.col("is_after"), F.col("item_no"))
            ).alias("old_name"),
            F.min_by(
                "degree_course_name", F.when(F.col("is_after"), F.col("item_no"))
            ).alias("new_name"),
        )
        .where(F.when(F.col("website_course") != "", ~old_name.eqNullSafe(new_name)))
        .select(*group_keys, change_type.alias("change"), old_name, new_name)
    )


def find_listing_periods(sites: Sites, captures: DataFrame) -> DataFrame:
    """Return each period in which a course appears in consecutive successful captures of a listing.

    Only transitions that add or remove a course are paired; the capture count is the difference between their
    sequence numbers. A sentinel transition after the last capture closes any periods that are still open.
    """
    pages = _build_page_sequences(sites, captures).annotate(
        previous=["fetched_at", "courses"],
        following=["capture_id"],
        running_total=F.lit(1),
    )
    transitions = pages.rows.selectExpr(
        *LISTING,
        """stack(2,
            true, running_total, capture_id, previous.fetched_at, fetched_at, previous.courses, courses,
            following IS NULL, running_total + 1, NULL, fetched_at, NULL, courses, NULL
        ) AS (taken, step_no, capture_id, before_at, after_at, before, after)""",
    )

    transition_columns = ["step_no", "capture_id", "before_at", "after_at"]
    course_keys = ["source_name", "url", "degree_course_name", "website_course"]
    change_events = (
        _get_courses_before_and_after(sites, transitions.where("taken"))
        .groupBy(*course_keys, *transition_columns)
        .agg(F.every("is_after").alias("comes"), (~F.some("is_after")).alias("goes"))
        .where(F.col("comes") | F.col("goes"))
    )
    paired_events = (
        Sequences.of(change_events, course_keys, ["step_no"])
        .annotate(following=transition_columns)
        .rows
    )
    return paired_events.where("comes").select(
        *course_keys,
        F.col("capture_id").alias("first_capture_id"),
        F.col("after_at").alias("first_seen_at"),
        F.col("following.before_at").alias("last_seen_at"),
        F.col("following.after_at").alias("gone_at"),
        (F.col("following.step_no") - F.col("step_no")).alias("captures"),
    )


def track_monthly_selectors(sites: Sites, captures: DataFrame) -> DataFrame:
    """Count selector usage per source and month, and flag drift when the most used selector changes."""
    count_columns = {
        PRIMARY: "primary_captures",
        FALLBACK: "fallback_captures",
        NO_ITEMS: "empty_captures",
    }
    primary, fallback, empty = map(F.col, count_columns.values())
    main_selector = (
        F.when(primary >= F.greatest(fallback, empty), PRIMARY)
        .when(fallback >= empty, FALLBACK)
        .otherwise(NO_ITEMS)
    )
    # Each source has one row per month at this point, so the window partitions stay small.
    previous_selector = F.lag("main_selector").over(
        Window.partitionBy("source_name").orderBy("month_start")
    )
    return (
        join_sources(
            sites, _read_successful_pages(sites, captures, "selector", "item_count")
        )
        .groupBy(
            "source_name", F.trunc(utc_date("fetched_at"), "month").alias("month_start")
        )
        .agg(
            *(
                F.count_if(F.col("selector") == selector).alias(name)
                for selector, name in count_columns.items()
            ),
            F.sum("item_count").alias("item_count"),
        )
        .withColumn("main_selector", main_selector)
        .withColumn(
            "drifted",
            F.coalesce(previous_selector != F.col("main_selector"), F.lit(False)),
        )
    )


def reconcile(sites: Sites, captures: DataFrame, courses: DataFrame) -> DataFrame:
    """Classify each (university, course name) pair as currently listed, stored, or both.

    Universities with no successful listing capture are excluded because their current courses are unknown.
    """
    pages = materialise(
        get_latest_pages(
            read_listing_pages(sites, captures.where(is_good_capture())), "courses"
        )
    )
    captured_universities = (
        join_sources(sites, pages, "university_id").select("university_id").distinct()
    )
    key_columns = ["university_id", name_key("degree_course_name").alias("name_key")]
    listed = (
        identify(sites, unnest(pages, "courses"), per_tag=False)
        .select(*key_columns, "website_course")
        .distinct()
    )
    stored = semi_join(courses, captured_universities, "university_id").select(
        *key_columns, "last_updated"
    )
    state = F.when(F.col("stored_rows") == 0, "listed_only").when(
        F.col("listed_links") == 0, "stored_only"
    )
    return (
        union_all([listed, stored], fill_missing=True)
        .where(F.col("name_key") != "")
        .groupBy("university_id", "name_key")
        .agg(
            F.count("website_course").alias("listed_links"),
            F.count("last_updated").alias("stored_rows"),
            F.max("last_updated").alias("last_updated"),
        )
        .withColumn("state", state.otherwise("both"))
        .select(
            "university_id",
            "name_key",
            "state",
            "listed_links",
            "stored_rows",
            "last_updated",
        )
    )
