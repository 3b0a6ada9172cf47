"""End-to-end pipeline runs, from captured pages to the stored catalogue, and the requests that trigger them."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.config import Config
from courseloom.operators.keyed import union_all
from courseloom.plans import runs
from courseloom.plans.builders import ItemBuilder, Item
from courseloom.plans.integrity import summarise_tables
from courseloom.plans.layouts import TABLE_ROWS, register
from courseloom.plans.refresh import SOURCE_STATUS, refresh
from courseloom.plans.sites import Sites
from courseloom.plans.statistics import to_report_rows
from courseloom.queries.workspace import RUN_TIME, create_store
from courseloom.schemas import CATALOGUE, COURSES, UNIVERSITIES
from courseloom.sources.scratch import new_folder
from courseloom.sources.store import Snapshot, Store
from courseloom.sources.tables import Tables

# A configuration file that declares layouts for table rows and script feeds.
EXTRA_LAYOUTS_PATH = Path(__file__).with_name("more_layouts.json")


def refresh_catalogue(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the main pipeline: upsert the courses from all enabled sources and return the course table."""
    tables = Tables(spark, data_dir)
    store = create_store(tables, UNIVERSITIES, COURSES)
    return refresh(store, Sites.of(tables), tables["page_captures"], run_time)[
        COURSES.name
    ]


def source_run_status(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh an empty store and return each source's status: saved, empty, failed, skipped or ignored."""
    tables = Tables(spark, data_dir)
    return refresh(
        create_store(tables), Sites.of(tables), tables["page_captures"], run_time
    )[SOURCE_STATUS].drop("run_at")


def refresh_configured_layouts(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    config_path: str | Path = EXTRA_LAYOUTS_PATH,
    report_path: str | None = None,
) -> DataFrame:
    """Run the main pipeline with additional layouts from a configuration file and return the course table."""
    tables = Tables(spark, data_dir)
    config = Config.load(config_path)
    store = create_store(tables, UNIVERSITIES, COURSES)
    runs.run(
        tables,
        store,
        config,
        run_time,
        report_path=report_path or new_folder(spark, "statistics"),
    )
    return store.current()[COURSES.name]


def retry_failed_sources(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a run with a faulty builder, retry a day later with the builder fixed, and return the status log."""

    def fail_on_long_page(items: list[Item]) -> None:
        if len(items) > 12:
            raise OverflowError("the page has over 12 items")

    def fail_on_msc(item: Item) -> Item:
        if "MSc" in item["name"]:
            raise NotImplementedError("the award MSc is unknown")
        return item

    tables = Tables(spark, data_dir)
    store = create_store(tables)
    captures = tables["page_captures"]
    faulty_layout = replace(
        TABLE_ROWS, builder=ItemBuilder(fail_on_long_page, fail_on_msc)
    )
    refresh(
        store, Sites.of(tables, register("rows", faulty_layout)), captures, run_time
    )
    fixed_sites = Sites.of(tables, register("rows", TABLE_ROWS))
    status_log = refresh(
        store, fixed_sites, captures, run_time + timedelta(days=1), retry=True
    )[SOURCE_STATUS]
    return status_log.select("run_at", "source_name", "state", "courses_saved", "error")


class _FaultInjectingStore(Store):
    """Store that writes normally but raises InterruptedError instead of publishing versions after `last_version`."""

    def __init__(self, store: Store, last_version: int):
        super().__init__(store.spark, store.root)
        self.last_version = last_version

    def publish(self, staged: Snapshot) -> Snapshot:
        if staged.version > self.last_version:
            raise InterruptedError(f"stopped before version {staged.version}")
        return super().publish(staged)


def resume_interrupted_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a mid-write failure and count courses per university before the run, at failure and after restart.

    The run is interrupted once the `links` sources are committed and the `cards` sources are staged but uncommitted.
    """
    tables = Tables(spark, data_dir)
    store = create_store(tables, UNIVERSITIES, COURSES)
    refresh_args = (
        Sites.of(tables),
        tables["page_captures"],
        run_time,
        [["links"], ["cards"]],
    )
    before = store.open()
    with suppress(InterruptedError):
        refresh(
            _FaultInjectingStore(store, last_version=before.version + 1), *refresh_args
        )
    at_failure = store.current()
    after = refresh(store, *refresh_args)

    snapshots = {
        "courses_before": before,
        "courses_at_stop": at_failure,
        "courses_after": after,
    }
    courses = union_all(
        snapshot[COURSES.name].withColumn("state", F.lit(name))
        for name, snapshot in snapshots.items()
    )
    return courses.groupBy("university_id").agg(
        *(F.count_if(F.col("state") == name).alias(name) for name in snapshots)
    )


def clean_run_with_exports(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Back up, reset, ingest and export, then return the final statistics with the backup and export row counts."""
    tables = Tables(spark, data_dir)
    store = create_store(tables, *CATALOGUE)
    config = Config(export_path=new_folder(spark, "exports"))
    result = runs.run(tables, store, config, run_time, clean=True, export="all")
    backup_counts = to_report_rows(
        summarise_tables(store.backup(result.backup)),
        "backup",
        "table_name",
        "row_count",
    )
    export_counts = [
        to_report_rows(
            export.row_counts(), f"export_{export.format.name}", "data_set", "row_count"
        )
        for export in result.exports
    ]
    return union_all([result.statistics, backup_counts, *export_counts])


def resolve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the stages that each logged run request executes, based on its flags and configuration."""
    return runs.resolve_requested_actions(Tables(spark, data_dir)["run_requests"])


def select_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources selected by each logged run request, with their listing page counts."""
    tables = Tables(spark, data_dir)
    return runs.resolve_requested_sources(tables["run_requests"], Sites.of(tables))
