"""Streaming jobs that monitor the crawler: daily health per host and the request rate of its visits.

No watermarks are used: each capture is counted exactly once, even if it arrives late or is duplicated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courseloom.functions.captures import (
    BLANK,
    GOOD,
    HTTP_ERROR,
    NO_RESPONSE,
    capture_outcome,
)
from courseloom.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    utc_date,
)
from courseloom.functions.urls import host_of
from courseloom.operators.keyed import lookup_join, semi_join, union_all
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

FETCH_HEALTH = "fetch_health"
CRAWL_SECONDS = "crawl_seconds"
CRAWL_VISITS = "crawl_visits"

# Inactivity gap that ends a visit.
VISIT_GAP_SECONDS = 30 * 60

_OUTCOME_COUNTERS = {
    GOOD: "good",
    HTTP_ERROR: "http_errors",
    NO_RESPONSE: "no_responses",
    BLANK: "blanks",
}
_VISIT_COUNTERS = ("captures", "failures", "too_fast")
_HOST_SECOND_KEY = ("host", "second")
_SECONDS_PER_BUCKET = 6 * 3600


def _get_distinct_fetches(captures: DataFrame) -> DataFrame:
    enriched = captures.withColumns(
        {"host": host_of(F.col("url")), "outcome": capture_outcome()}
    )
    return enriched.select(
        "capture_id", "host", "fetched_at", "outcome", "elapsed_ms"
    ).dropDuplicates(["capture_id"])


def follow_health(store: Store, captures: DataFrame) -> DataStreamWriter:
    """Maintain outcome counts and mean response time per host and day."""
    daily_stats = (
        _get_distinct_fetches(captures)
        .groupBy("host", utc_date("fetched_at").alias("fetch_day"))
        .agg(
            F.count("*").alias("captures"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(name)
                for outcome, name in _OUTCOME_COUNTERS.items()
            ),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
    )
    return build_store_writer(
        daily_stats,
        store,
        FETCH_HEALTH,
        lambda _, batch: {FETCH_HEALTH: Upsert(batch, ["host", "fetch_day"])},
    )


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def _with_time_bucket(host_seconds: DataFrame) -> DataFrame:
    return host_seconds.withColumn(
        BUCKET_COLUMN, F.floor(F.col("second") / _SECONDS_PER_BUCKET)
    )


def _filter_after_pause(host_seconds: DataFrame) -> DataFrame:
    """Keep the (host, second) rows whose first fetch is at least one second after any fetch in the previous second."""
    previous = host_seconds.selectExpr(
        "host", "second + 1 AS second", "ended_at AS last_before"
    )
    gap = micros_between("last_before", "started_at")
    return lookup_join(host_seconds, previous, _HOST_SECOND_KEY).where(
        gap.isNull() | (gap >= MICROS_PER_SECOND)
    )


def _merge_into_visits(intervals: DataFrame) -> DataFrame:
    """Sessionise by host: merge intervals that overlap or are less than the visit gap apart, summing their counters.

    Intervals that start in the same gap-sized time bucket always merge. Pre-aggregating them bounds
    a host's window partition by the time range covered, regardless of its number of fetches.
    """
    aggregates = [
        *_time_range_aggregates(),
        *(F.sum(name).alias(name) for name in _VISIT_COUNTERS),
    ]
    host_window = Window.partitionBy("host").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("host", time_bucket("started_at", VISIT_GAP_SECONDS))
        .agg(*aggregates)
        .withColumn("pause", micros_between(previous_end, "started_at"))
        .withColumn(
            "visit",
            F.count_if(F.col("pause") >= VISIT_GAP_SECONDS * MICROS_PER_SECOND).over(
                host_window
            ),
        )
        .groupBy("host", "visit")
        .agg(*aggregates)
        .drop("visit")
    )


def follow_visits(store: Store, captures: DataFrame) -> DataStreamWriter:
    """Maintain each host's visits. A late fetch may extend a visit or merge two.

    A fetch is too fast unless it is the first in its second and follows a gap of at least one second. This avoids
    sorting fetches: a micro-batch looks up adjacent seconds and counts those gaps before and after it is applied.
    """

    def build_changes(snapshot: Snapshot, fetches: DataFrame) -> Changes:
        incoming = fetches.selectExpr(
            "host",
            "unix_seconds(fetched_at) AS second",
            *(f"fetched_at AS {name}" for name in ("started_at", "ended_at")),
            "1L AS captures",
            f"bigint(outcome != '{GOOD}') AS failures",
            "1L AS too_fast",
        )
        affected = incoming.groupBy(*_HOST_SECOND_KEY).agg(*_time_range_aggregates())
        lookup_keys = affected.selectExpr(
            "host", "explode(sequence(second - 1, second + 1)) AS second"
        ).distinct()
        existing = materialise(
            snapshot.find(
                CRAWL_SECONDS, affected.schema, _with_time_bucket(lookup_keys)
            ).drop(BUCKET_COLUMN)
        )
        updated = materialise(
            existing.unionByName(affected)
            .groupBy(*_HOST_SECOND_KEY)
            .agg(*_time_range_aggregates())
        )

        visits = snapshot.find(
            CRAWL_VISITS,
            incoming.schema,
            with_hash_bucket(incoming.select("host").distinct(), "host"),
        )
        old_gaps = _filter_after_pause(existing).withColumn("too_fast", F.lit(1))
        new_gaps = _filter_after_pause(updated).withColumn("too_fast", F.lit(-1))
        merged = _merge_into_visits(
            union_all([visits, incoming, old_gaps, new_gaps], fill_missing=True)
        )
        return {
            CRAWL_SECONDS: Upsert(
                _with_time_bucket(semi_join(updated, affected, _HOST_SECOND_KEY)),
                _HOST_SECOND_KEY,
            ),
            CRAWL_VISITS: Upsert(with_hash_bucket(merged, "host"), ["host"]),
        }

    return build_store_writer(
        _get_distinct_fetches(captures).dropna(subset="host"),
        store,
        CRAWL_VISITS,
        build_changes,
    )
