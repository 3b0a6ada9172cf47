"""Tests for the side outputs of write jobs and their behaviour on reruns."""

import logging
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courseloom.functions.courses import level_from_name
from courseloom.plans import (
    areas,
    compaction,
    refresh,
    retirement,
    universities,
    updates,
)
from courseloom.plans.builders import ItemBuilder
from courseloom.plans.layouts import TABLE_ROWS, register
from courseloom.plans.listings import DROPPED_ITEMS
from courseloom.plans.pages import FAILED_CAPTURES
from courseloom.plans.sites import Sites
from courseloom.plans.statistics import catalogue_statistics
from courseloom.queries import saving
from courseloom.queries.workspace import RUN_TIME, create_store
from courseloom.schemas import CATALOGUE, COURSES, UNIVERSITIES
from courseloom.sources.store import Upsert
from courseloom.sources.tables import Tables
from tests.awkward_tables import (
    ASH,
    ASH_ART,
    PAYLOADS,
    UPDATES,
    make_capture,
    make_course,
    make_listing,
    make_payload,
    make_source,
)
from tests.brute_force import BruteForce
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    parse_utc,
    collect_as_dict,
    table,
    write_tables,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def assert_same_tables(actual, expected) -> None:
    assert set(actual.tables) == set(expected.tables)
    for name in actual.tables:
        assert_same_rows(actual[name], expected[name])


def test_refresh_records_failures_and_is_idempotent(tables, caplog):
    store = create_store(tables, UNIVERSITIES)
    with caplog.at_level(logging.INFO, "courseloom"):
        first_run = refresh.refresh(
            store, Sites.of(tables), tables["page_captures"], RUN_TIME
        )

    assert collect_as_dict(first_run[FAILED_CAPTURES], "capture_id", "outcome") == {
        3: "http_error",
        4: "no_response",
        11: "blank",
    }
    assert_same_rows(
        first_run[DROPPED_ITEMS], BruteForce(tables.folder).quarantine_bad_items()
    )
    assert_same_rows(
        first_run[UNIVERSITIES.name],
        saving.register_universities(tables.spark, tables.folder),
    )
    assert_same_rows(first_run[refresh.RUN_STATISTICS], catalogue_statistics(first_run))
    assert "1 sources failed and 1 gave no course" in caplog.text
    assert (
        f"5 universities and {first_run[COURSES.name].count()} courses" in caplog.text
    )
    assert_same_tables(
        refresh.refresh(store, Sites.of(tables), tables["page_captures"], RUN_TIME),
        first_run,
    )


def test_resumed_refresh_skips_committed_stage_and_matches_uninterrupted_run(
    tables, store, monkeypatch
):
    job_args = Sites.of(tables), tables["page_captures"], RUN_TIME
    uninterrupted = refresh.refresh(create_store(tables), *job_args)
    read_pages = refresh.read_listing_pages
    layouts_read = []

    def fail_second_stage(sites, captures):
        layouts_read.extend(sites.layouts)
        if layouts_read == ["links", "cards"]:
            raise ConnectionError("the cluster went away")
        return read_pages(sites, captures)

    monkeypatch.setattr(refresh, "read_listing_pages", fail_second_stage)
    with pytest.raises(ConnectionError):
        refresh.refresh(store, *job_args, stages=[["links"], ["cards"]])
    resumed = refresh.refresh(store, *job_args, stages=[["links"], ["cards"]])
    assert layouts_read == ["links", "cards", "cards"]
    assert_same_tables(resumed, uninterrupted)


def fails_when_planned(name, tag):
    raise LookupError("no such level")


def fails_when_run(name, tag):
    return level_from_name(
        F.raise_error(F.concat(F.lit("no such level: "), name)).cast("string")
    )


@pytest.mark.parametrize("level", [fails_when_planned, fails_when_run])
def test_layout_error_fails_only_sources_using_that_layout(tables, store, level):
    sites = Sites.of(tables, register("rows", replace(TABLE_ROWS, level=level)))
    snapshot = refresh.refresh(store, sites, tables["page_captures"], RUN_TIME)
    (cedar,) = snapshot[refresh.SOURCE_STATUS].where("source_name = 'cedar'").collect()
    assert (cedar.state, cedar.courses_saved) == (
        "failed",
        0,
    ) and "no such level" in cedar.error
    assert snapshot[COURSES.name].count() == len(
        BruteForce(tables.folder)._new_courses()
    )


def test_builder_error_is_isolated_to_source_or_item_and_failed_source_is_retried(
    spark, store, tmp_path
):
    pages = {"long": ["Law", "Art", "Music"], "short": ["Law", "?"]}
    html = {
        site: "".join(f"<tr class=offer><td>{name}</td></tr>" for name in names)
        for site, names in pages.items()
    }
    data_dir = write_tables(
        tmp_path / "data",
        site_sources=[make_source(site, "rows") for site in pages],
        listing_urls=[make_listing(site, site) for site in pages],
        page_captures=[
            make_capture(capture_id, site, "2025-01-01", html[site])
            for capture_id, site in enumerate(pages)
        ],
    )
    tables = Tables(spark, data_dir)
    builder = ItemBuilder(
        lambda items: 1 / (3 - len(items)),
        lambda item: item | {"name": {"Law": "LLB"}[item["name"]]},
    )
    faulty_sites, fixed_sites = (
        Sites.of(tables, {"rows": replace(TABLE_ROWS, builder=item_builder)})
        for item_builder in (builder, None)
    )

    first_run = refresh.refresh(store, faulty_sites, tables["page_captures"], RUN_TIME)
    assert first_run[COURSES.name].select("degree_course_name").collect() == [("LLB",)]
    assert first_run[UNIVERSITIES.name].count() == 2
    assert (
        collect_as_dict(first_run[DROPPED_ITEMS], "item_text", "reason")["?"]
        == "item_error: KeyError: '?'"
    )

    retry_run = refresh.refresh(
        store, fixed_sites, tables["page_captures"], parse_utc("2026-02-01"), retry=True
    )
    assert sorted(
        row.degree_course_name for row in retry_run[COURSES.name].collect()
    ) == ["Art", "LLB", "Law", "Music"]
    status_df = (
        retry_run[refresh.SOURCE_STATUS]
        .orderBy("run_at", "source_name")
        .select("source_name", "state", "error")
    )
    assert status_df.collect() == [
        ("long", "failed", "ZeroDivisionError: division by zero"),
        ("short", "saved", None),
        ("long", "saved", None),
    ]


def test_delisted_course_and_child_rows_are_archived_in_one_commit(tables):
    store = create_store(tables, *CATALOGUE)
    delisted_df = table(
        tables.spark, COURSES.name, [make_course("C1", "Art", website_course=ASH_ART)]
    )
    before = store.commit(
        store.current(), {COURSES.name: Upsert(delisted_df, [COURSES.key])}
    )
    listing_status_df = retirement.get_link_listing_status(
        Sites.of(tables), tables["page_captures"], recent_captures=2
    )

    first_run = retirement.archive_delisted_courses(store, listing_status_df)
    assert first_run.version == before.version + 1
    assert set(
        collect_as_dict(
            first_run["retired_learning_modules"], "learning_code", COURSES.key
        )
    ) == {"M2", "M10", "M3"}
    for source_table, archive_name in retirement.ARCHIVE_TABLES.items():
        assert_same_rows(
            first_run[source_table.name].union(first_run[archive_name]),
            before[source_table.name],
        )
    assert_same_tables(
        retirement.archive_delisted_courses(store, listing_status_df), first_run
    )


def test_rank_object_with_duplicate_key_is_flagged_unreadable(spark):
    # Synthetic record with a deliberately duplicated JSON key.
    payload = make_payload("U", ranking_world="odd", city="odd").replace(
        '"odd"', '{"a":1,"a":2}'
    )
    (parsed,) = universities.parse_records(
        table(spark, "university_records", [{"payload": payload}])
    ).collect()
    assert (parsed.verdict, parsed.unreadable_fields) == (
        "accepted",
        ["university_ranking_world"],
    )


def test_sources_without_university_name_are_quarantined(tables, store):
    snapshot = universities.save_source_universities(store, Sites.of(tables), RUN_TIME)
    assert collect_as_dict(
        snapshot[universities.REJECTED_SOURCES], "source_name", "university_id"
    ) == {"elm": "UELM"}


def test_rejected_records_are_quarantined_with_payloads(tables, store):
    first_run = universities.save_records(store, tables["university_records"])
    assert collect_as_dict(
        first_run[universities.REJECTED_RECORDS], "record_id", "payload"
    ) == dict(list(enumerate(PAYLOADS))[10:])
    assert_same_tables(
        universities.save_records(store, tables["university_records"]), first_run
    )


def test_rejected_updates_are_quarantined_with_all_columns(tables, store):
    first_run = updates.save_updates(store, tables["course_updates"])
    rejected_df = first_run[updates.REJECTED_UPDATES]
    assert rejected_df.columns == [
        *tables["course_updates"].columns,
        "reason",
        "caused_by",
    ]
    expected_reasons = {
        3: "null_code",
        5: "batch_rolled_back",
        6: "null_name",
        7: "null_name",
    }
    assert collect_as_dict(rejected_df, "update_id", "reason") == expected_reasons
    assert_same_tables(updates.save_updates(store, tables["course_updates"]), first_run)


def test_updates_with_missing_column_raise_before_any_write(tables, store, tmp_path):
    with pytest.raises(ValueError, match="tuition_fees"):
        updates.save_updates(store, tables["course_updates"].drop("tuition_fees"))
    assert not (tmp_path / "store").exists()

    data_dir = write_tables(tmp_path / "data")
    pq.write_table(
        create_arrow_table("course_updates", UPDATES).drop("remote_mode"),
        f"{data_dir}/course_updates.parquet",
    )
    with pytest.raises(ValueError, match="remote_mode"):
        saving.upsert_courses(tables.spark, data_dir)


def test_area_backfill_is_idempotent(tables):
    job_args = (
        create_store(tables, COURSES),
        tables["site_sources"],
        tables["area_rules"],
    )
    first_run = areas.backfill_areas(*job_args, RUN_TIME)
    assert_same_tables(
        areas.backfill_areas(*job_args, parse_utc("2026-02-01")), first_run
    )


def test_compaction_commits_once_and_maps_removed_codes_to_surviving_codes(tables):
    store = create_store(tables, *CATALOGUE)
    first_run = compaction.compact(store)
    assert first_run.version == 1
    assert_same_tables(compaction.compact(store), first_run)

    newer_duplicate = make_course(
        "C0",
        "Health Economics",
        website_course=f"{ASH}#x",
        last_updated=parse_utc("2026-01-01"),
    )
    upsert_df = table(tables.spark, COURSES.name, [newer_duplicate])
    store.commit(store.current(), {COURSES.name: Upsert(upsert_df, [COURSES.key])})
    merged_codes_df = compaction.compact(store)[compaction.MERGED_CODES]
    assert collect_as_dict(merged_codes_df, "removed_code", COURSES.key) == {
        "C1": "C0",
        "C2": "C0",
        "C6": "C7",
    }
