"""Tests for streaming guarantees: restart recovery, quarantining and independence from micro-batch boundaries."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from courseloom.plans.listings import DROPPED_ITEMS
from courseloom.plans.pages import FAILED_CAPTURES
from courseloom.plans.sites import Sites
from courseloom.plans.universities import REJECTED_RECORDS
from courseloom.plans.updates import REJECTED_UPDATES
from courseloom.schemas import COURSES
from courseloom.sources.store import BUCKET_COLUMN, Store
from courseloom.sources.tables import Tables
from courseloom.streaming import courses, fetches, page_versions, rankings
from courseloom.streaming.inbox import process_available, read_inbox, replay
from tests.awkward_tables import (
    ASH,
    CAPTURES,
    LAW,
    make_capture,
    make_link_items,
    make_payload,
    update,
)
from tests.brute_force import is_good
from tests.support import (
    create_arrow_table,
    parse_utc,
    collect_as_dict,
    collect_rows,
    table,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new inbox file and runs a job on the available data."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_process(job, table_name: str, *rows: dict) -> None:
        pq.write_table(
            create_arrow_table(table_name, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        process_available(spark, job, str(inbox), table_name)

    return write_and_process


class CrashingStore(Store):
    def __init__(self, store: Store, after_publishing: bool):
        super().__init__(store.spark, store.root)
        self.after_publishing = after_publishing

    def publish(self, staged):
        if self.after_publishing:
            super().publish(staged)
        raise ConnectionError("the cluster went away")


@pytest.mark.parametrize(
    "after_publishing", [False, True], ids=["before the commit", "after the commit"]
)
def test_late_fetch_merges_two_visits_exactly_once_after_crash(
    store, deliver, after_publishing
):
    def make_fetch(capture_id: int, time: str) -> dict:
        return make_capture(capture_id, ASH, f"2025-01-01 {time}", "<p>")

    job = partial(fetches.follow_visits, store)
    deliver(
        job, "page_captures", make_fetch(1, "10:00:00.5"), make_fetch(4, "10:40:00.2")
    )
    assert store.current()[fetches.CRAWL_VISITS].count() == 2

    crashing_job = partial(
        fetches.follow_visits, CrashingStore(store, after_publishing)
    )
    with pytest.raises(StreamingQueryException, match="the cluster went away"):
        deliver(
            crashing_job,
            "page_captures",
            make_fetch(2, "10:20:00"),
            make_fetch(3, "10:39:59.3"),
        )
    deliver(
        job, "page_captures", make_fetch(2, "10:20:00"), make_fetch(5, "10:40:00.2")
    )
    (visit,) = collect_rows(store.current()[fetches.CRAWL_VISITS])
    assert (visit["started_at"], visit["ended_at"]) == (
        parse_utc("2025-01-01 10:00:00.5"),
        parse_utc("2025-01-01 10:40:00.2"),
    )
    assert (visit["captures"], visit["failures"], visit["too_fast"]) == (5, 0, 2)


def test_late_capture_does_not_overwrite_newer_course(
    spark, awkward_dir, store, deliver
):
    job = partial(courses.follow_captures, store, Sites.of(Tables(spark, awkward_dir)))
    html = make_link_items(LAW) + '<div class="course-item">'
    failed_capture = make_capture(3, ASH, "2025-07-01", None)
    deliver(
        job, "page_captures", make_capture(2, ASH, "2025-06-01", html), failed_capture
    )
    deliver(
        job, "page_captures", make_capture(1, ASH, "2025-01-01", html), failed_capture
    )
    snapshot = store.current()
    assert {row["last_updated"] for row in collect_rows(snapshot[COURSES.name])} == {
        parse_utc("2025-06-01")
    }
    assert snapshot[FAILED_CAPTURES].select("capture_id", "outcome").collect() == [
        (3, "no_response")
    ]
    assert collect_as_dict(snapshot[DROPPED_ITEMS], "capture_id", "reason") == {
        1: "no_link",
        2: "no_link",
    }


def test_rejected_updates_are_quarantined_once_and_reset_replays_stream(store, deliver):
    job = partial(courses.follow_updates, store)
    null_name_update = update(2, 1, "2025-01-01", "B", None)
    deliver(
        job, "course_updates", update(1, 1, "2025-01-01", "A", "Kept"), null_name_update
    )
    store.reset(parse_utc("2026-01-01"))
    deliver(
        job,
        "course_updates",
        null_name_update,
        update(3, 2, "2025-01-02", None, "No code"),
    )
    assert sorted(
        store.current()[REJECTED_UPDATES].select("update_id", "reason").collect()
    ) == [
        (2, "null_name"),
        (3, "null_code"),
    ]
    assert collect_as_dict(
        store.current()[COURSES.name], COURSES.key, "degree_course_name"
    ) == {"A": "Kept"}


def test_late_rank_between_equal_ranks_counts_as_two_changes(store, deliver):
    def make_record(day: int, rank: int) -> dict:
        return {
            "record_id": day,
            "received_at": parse_utc(f"2025-01-0{day}"),
            "payload": make_payload("U", ranking_world=rank),
        }

    job = partial(rankings.follow_rankings, store)
    deliver(
        job,
        "university_records",
        make_record(1, 10),
        make_record(3, 10),
        make_record(9, 0) | {"payload": "{"},
    )
    deliver(job, "university_records", make_record(2, 5), make_record(3, 10))
    deliver(job, "university_records", make_record(4, 10))
    (standing,) = collect_rows(
        store.current()[rankings.RANK_STANDINGS].drop("last_record", BUCKET_COLUMN)
    )
    assert list(standing.values()) == ["U", 4, 10, 10, 5, 2, parse_utc("2025-01-03")]
    assert collect_as_dict(store.current()[REJECTED_RECORDS], "payload", "reason") == {
        "{": "malformed"
    }


def test_each_page_version_body_is_written_once(spark, awkward_dir, store, tmp_path):
    job = partial(page_versions.follow_versions, store, str(tmp_path / "bodies"))
    replay(Tables(spark, awkward_dir), "page_captures", job)
    bodies_df = spark.read.parquet(str(tmp_path / "bodies")).select("url", "html")
    assert sorted(bodies_df.collect()) == sorted(
        {(row["url"], row["html"]) for row in CAPTURES if is_good(row)}
    )


def test_page_body_is_not_duplicated_after_crash(spark, store, deliver, tmp_path):
    def make_job(target_store: Store):
        return partial(
            page_versions.follow_versions, target_store, str(tmp_path / "bodies")
        )

    deliver(make_job(store), "page_captures", make_capture(1, ASH, "2025-01-01", "one"))
    with pytest.raises(StreamingQueryException, match="the cluster went away"):
        deliver(
            make_job(CrashingStore(store, False)),
            "page_captures",
            make_capture(2, ASH, "2025-01-02", "two"),
        )
    deliver(make_job(store), "page_captures", make_capture(3, ASH, "2025-01-03", "one"))
    assert sorted(
        spark.read.parquet(str(tmp_path / "bodies")).select("html").collect()
    ) == [("one",), ("two",)]


def test_single_row_micro_batch_reads_small_fraction_of_stored_table(
    spark, store, deliver, settings
):
    # Vectored reads bypass the Hadoop FileSystem statistics.
    settings({"parquet.hadoop.vectored.io.enabled": "false"})

    def get_bytes_read() -> int:
        fs_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(statistics.getBytesRead() for statistics in fs_statistics)

    stored_df = spark.range(1_000_000).selectExpr(
        "md5(string(id)) AS degree_course_code", "'Law' AS course_area"
    )
    job = partial(courses.follow_area_counts, store, stored_df)
    code = stored_df.first()[0]
    deliver(
        job,
        "course_updates",
        update(1, 1, "2025-01-01", "new", "Art", course_area="Arts"),
    )

    bytes_before_batch = get_bytes_read()
    deliver(
        job,
        "course_updates",
        update(2, 2, "2025-01-02", code, "Art", course_area="Arts"),
    )
    bytes_after_batch = get_bytes_read()
    store.current().layers(courses.COURSE_AREAS)[0].write.format("noop").mode(
        "append"
    ).save()
    assert (
        bytes_after_batch - bytes_before_batch
        < (get_bytes_read() - bytes_after_batch) / 10
    )
    assert collect_as_dict(
        store.current()[courses.AREA_COUNTS], "course_area", "courses_after"
    ) == {"Law": 999_999, "Arts": 2}


def test_multi_file_table_is_replayed_without_copying(
    spark, store, tmp_path, written_plans
):
    table(spark, "page_captures", CAPTURES).repartition(5).write.parquet(
        f"{tmp_path}/page_captures.parquet"
    )
    replay(
        Tables(spark, str(tmp_path)),
        "page_captures",
        partial(fetches.follow_health, store),
    )
    assert store.current().version == 2
    assert sum(
        row["captures"] for row in collect_rows(store.current()[fetches.FETCH_HEALTH])
    ) == len(CAPTURES)
    assert not any(
        "html" in list(plan.schema().fieldNames()) for plan in written_plans[1:]
    )


def test_frequently_fetched_listing_is_deduplicated_before_source_join(
    spark, awkward_dir, store, tmp_path, monkeypatch
):
    def count_and_identify(sites, items, identify=courses.identify):
        return identify(sites, items.observe("joined", F.count("*").alias("items")))

    monkeypatch.setattr(courses, "identify", count_and_identify)
    successful_captures = [
        make_capture(day, ASH, f"2025-01-{1 + day * 7 % 30:02d}", make_link_items(LAW))
        for day in range(30)
    ]
    failed_captures = [
        make_capture(capture_id, ASH, "2025-02-01", None) for capture_id in (30, 31)
    ]
    (inbox := tmp_path / "inbox").mkdir()
    pq.write_table(
        create_arrow_table("page_captures", successful_captures + failed_captures),
        inbox / "0.parquet",
    )

    sites = Sites.of(Tables(spark, awkward_dir))
    captures = read_inbox(spark, str(inbox), "page_captures")
    query = (
        courses.follow_captures(store, sites, captures)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snapshot = store.current()
    assert {row["last_updated"] for row in collect_rows(snapshot[COURSES.name])} == {
        parse_utc("2025-01-30")
    }
    assert collect_as_dict(snapshot[FAILED_CAPTURES], "capture_id", "outcome") == {
        30: "no_response",
        31: "no_response",
    }
    assert query.recentProgress[0].observedMetrics["joined"]["items"] == 3
