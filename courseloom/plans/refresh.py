"""The main pipeline: ingest the captured listing pages of all active sources into the stored catalogue."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courseloom.functions.captures import GOOD
from courseloom.functions.times import to_utc, last_updated_timestamp
from courseloom.operators.keyed import (
    with_child_count,
    lookup_join,
    semi_join,
    anti_join,
)
from courseloom.plans.failures import (
    find_failing_layouts,
    get_source_errors,
    exclude_layouts,
)
from courseloom.plans.listings import (
    get_distinct_courses,
    quarantine_dropped_items,
    read_listing_pages,
    build_source_visits,
)
from courseloom.plans.pages import quarantine_failed_captures
from courseloom.plans.sites import FAILED, IGNORED, SKIPPED, Sites
from courseloom.plans.statistics import catalogue_statistics
from courseloom.plans.universities import NO_UNIVERSITY_NAME, get_source_universities
from courseloom.schemas import COURSE_FIELDS, COURSES, UNIVERSITIES
from courseloom.session import map_concurrently
from courseloom.sources.scratch import materialise, temporary_tables
from courseloom.sources.store import Changes, Snapshot, Store, Upsert

logger = logging.getLogger(__name__)

# Persistent run history: the status of each source at each `run_at`.
SOURCE_STATUS = "source_status"
RUN_STATISTICS = "run_statistics"

SAVED, EMPTY = "saved", "empty"

# Key in a snapshot's `progress` that holds the checkpoint of an unfinished run.
_PROGRESS_KEY = "refresh"


def refresh(
    store: Store,
    sites: Sites,
    captures: DataFrame,
    run_time: datetime,
    stages: Sequence[Sequence[str]] | None = None,
    retry: bool = False,
) -> Snapshot:
    """Upsert the active sources' universities and courses, and record each source's status.

    If a source's layout raises an error, the source fails: its university is saved, but none of its courses.
    Other sources are unaffected. With `retry`, only sources whose last attempt failed are processed.

    `stages` are groups of layouts that are committed sequentially; the default is a single stage with
    all layouts. An interrupted run skips its committed stages when restarted with the same `run_time`.
    Course codes are stable, so rerunning a completed run is also idempotent.
    """
    state = store.open()
    run_id = to_utc(run_time).isoformat()
    selected_sites = _select_failed_sources(state, sites) if retry else sites
    # Derive universities from all active sources, so that the result is independent of stages and retries.
    universities = get_source_universities(sites, run_time)
    for stage in stages or [list(sites.layouts)]:
        committed = state.progress.get(_PROGRESS_KEY, {}).get(run_id, [])
        if pending := [layout for layout in stage if layout not in committed]:
            progress = {_PROGRESS_KEY: {run_id: [*committed, *pending]}}
            state = _save_stage(
                state,
                selected_sites,
                pending,
                universities,
                captures,
                run_time,
                progress,
            )
    return _finalise_run(state)


def _select_failed_sources(state: Snapshot, sites: Sites) -> Sites:
    if SOURCE_STATUS not in state:
        raise ValueError("there is no earlier run to retry")
    attempts = state[SOURCE_STATUS].where(~F.col("state").isin(IGNORED, SKIPPED))
    latest_status = attempts.groupBy("source_name").agg(
        F.max_by("state", "run_at").alias("state")
    )
    return sites.only_sources(latest_status.where(F.col("state") == FAILED))


def quarantine_visit_failures(visits: DataFrame) -> Changes:
    """Build the upserts that quarantine the failed captures and dropped items in `visits`."""
    return {**quarantine_failed_captures(visits), **quarantine_dropped_items(visits)}


def _build(active_sites: Sites, captures: DataFrame) -> list[DataFrame]:
    """Materialise the listing page visits and their courses. All layout-specific code is executed here."""
    pages = materialise(read_listing_pages(active_sites, captures))
    courses = get_distinct_courses(active_sites, pages).select(
        "source_name", *COURSE_FIELDS
    )
    return map_concurrently(
        pages.sparkSession,
        materialise,
        [build_source_visits(active_sites, pages), courses],
    )


def _save_stage(
    state: Snapshot,
    sites: Sites,
    layouts: Sequence[str],
    universities: DataFrame,
    captures: DataFrame,
    run_time: datetime,
    progress: dict,
) -> Snapshot:
    active_sites = sites.running().only_layouts(*layouts)
    in_stage = active_sites.has_known_layout()
    university_ids = (
        active_sites.sources.where(in_stage).select(UNIVERSITIES.key).distinct()
    )
    sources = sites.sources.where(in_stage | ~sites.has_known_layout()).withColumn(
        "state", sites.why_left_out()
    )

    with temporary_tables(state.store.spark):
        layout_errors = {}
        try:
            visits, courses = _build(active_sites, captures)
        except Exception:
            if not (layout_errors := find_failing_layouts(active_sites, captures)):
                raise
            visits, courses = _build(
                exclude_layouts(active_sites, layout_errors), captures
            )
        if (errors := get_source_errors(active_sites, visits, layout_errors)) is None:
            sources = sources.withColumn("raised", F.lit(None))
        else:
            sources, courses = lookup_join(sources, errors, "source_name"), anti_join(
                courses, errors, "source_name"
            )

        status = _build_source_status(sources, visits, courses, run_time)
        metrics = Observation()
        state_counts = (
            F.count_if(F.col("state") == name).alias(name) for name in (FAILED, EMPTY)
        )
        course_updates = courses.select(
            *COURSE_FIELDS, last_updated_timestamp(run_time).alias("last_updated")
        )
        changes = {
            UNIVERSITIES.name: Upsert(
                semi_join(universities, university_ids, UNIVERSITIES.key),
                [UNIVERSITIES.key],
            ),
            COURSES.name: Upsert(course_updates, [COURSES.key]),
            SOURCE_STATUS: Upsert(
                status.observe(metrics, *state_counts), ["run_at", "source_name"]
            ),
            **quarantine_visit_failures(visits),
        }
        state = state.store.commit(state, changes, progress)

    if any(metrics.get.values()):
        logger.warning(
            "%(failed)d sources failed and %(empty)d gave no course; see the status table",
            metrics.get,
        )
    return state


def _build_source_status(
    sources: DataFrame, visits: DataFrame, courses: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one status row per source.

    Sources that ran have a null `state`, which is filled in from `raised` and the number of courses saved.
    """
    is_good = F.col("outcome") == GOOD
    counts = F.count_if(is_good).alias("good_captures"), F.count_if(~is_good).alias(
        "failed_captures"
    )
    status = lookup_join(
        sources, visits.groupBy("source_name").agg(*counts), "source_name"
    )
    succeeded = F.col("raised").isNull()
    result_state = (
        F.when(~succeeded, FAILED)
        .when(F.col("courses_saved") > 0, SAVED)
        .otherwise(EMPTY)
    )
    return with_child_count(status, courses, "source_name", "courses_saved").select(
        F.lit(to_utc(run_time)).alias("run_at"),
        "source_name",
        "university_id",
        F.coalesce("state", result_state).alias("state"),
        *(
            F.zeroifnull(F.when(succeeded, F.col(name))).alias(name)
            for name in ("good_captures", "failed_captures")
        ),
        "courses_saved",
        F.when(F.col("state") == FAILED, NO_UNIVERSITY_NAME)
        .otherwise(F.col("raised"))
        .alias("error"),
    )


def _finalise_run(state: Snapshot) -> Snapshot:
    """Save the final statistics, log their totals and mark the run as complete."""
    totals = Observation()
    metric = F.col("metric")
    value = F.col("value")
    aggs = (
        F.max(F.when(metric == name, value)).alias(name)
        for name in ("universities", "courses")
    )
    statistics = catalogue_statistics(state).observe(totals, *aggs)
    state = state.store.commit(state, {RUN_STATISTICS: statistics}, {_PROGRESS_KEY: {}})
    logger.info(
        "the catalogue now holds %(universities)d universities and %(courses)d courses",
        totals.get,
    )
    return state
