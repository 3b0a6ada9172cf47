"""Orchestrate the pipeline's jobs, and resolve logged run requests to their actions and sources."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from courseloom.config import Config
from courseloom.functions.payloads import (
    is_json_object,
    parse_json_object,
    variant_to_string_array,
)
from courseloom.operators.keyed import with_child_count, lookup_join
from courseloom.operators.selectors import validate_patterns
from courseloom.plans.refresh import RUN_STATISTICS, refresh
from courseloom.plans.sites import Sites
from courseloom.plans.statistics import catalogue_statistics
from courseloom.schemas import struct_of
from courseloom.sources.exports import (
    ALL_FORMATS,
    FORMATS,
    Export,
    select_formats,
    export_catalogue,
)
from courseloom.sources.store import Store
from courseloom.sources.tables import TableSet

# Wildcard source name. It selects all configured sources, not all registered ones.
ALL_SOURCES = "all"


@dataclass(frozen=True)
class RunResult:
    """The result of a run. `statistics` describes the store after the run, `statistics_before` before ingestion."""

    statistics: DataFrame
    statistics_before: DataFrame | None = None
    backup: str | None = None
    exports: list[Export] = field(default_factory=list)


def configure_sites(inputs: TableSet, config: Config) -> Sites:
    """Build the registry with the configured layouts, enabling the configured sources if any are specified."""
    sites = Sites.of(inputs, config.layouts)
    spark = sites.sources.sparkSession
    validate_patterns(
        spark,
        (
            selector
            for layout in config.layouts.values()
            for selector in layout.selectors
        ),
    )
    if config.site_layouts:
        sites = sites.declaring(spark.read.parquet(config.site_layouts))
    has_explicit_sources = (
        config.universities is not None and ALL_SOURCES not in config.universities
    )
    return sites.enabling(config.universities) if has_explicit_sources else sites


def run(
    inputs: TableSet,
    store: Store,
    config: Config,
    run_time: datetime,
    *,
    export: str | None = None,
    clean: bool = False,
    statistics: bool = False,
    no_ingest: bool = False,
    retry: bool = False,
    report_path: str | None = None,
) -> RunResult:
    """Open the store, ingest the captured pages of the configured sources, export and report.

    export        "json", "csv", "excel" or "all"
    clean         back up and empty the store first
    statistics    also report before ingestion; without `export` or `no_ingest`, only report
    no_ingest     skip ingestion and use the existing catalogue
    retry         ingest only the sources whose last attempt failed
    report_path   a new directory to write the full final statistics to
    """
    # Fail fast on an unknown export format or an invalid layout, before anything is modified.
    if export is not None:
        select_formats(export)
    report_only = statistics and export is None and not no_ingest
    sites = None if report_only or no_ingest else configure_sites(inputs, config)

    backup = store.reset(run_time) if clean else None
    state = store.open()
    report = report_before = catalogue_statistics(state)
    if sites:
        state = refresh(store, sites, inputs["page_captures"], run_time, retry=retry)
        report = state[RUN_STATISTICS]
    exports = (
        export_catalogue(store.spark, state, config.export_path, export, run_time)
        if export
        else []
    )
    if report_path:
        report.write.parquet(report_path)
    return RunResult(
        report,
        report_before if statistics and not report_only else None,
        backup,
        exports,
    )


def _config_state() -> Column:
    config = F.col("config_json")
    return (
        F.when(config.isNull(), "default")
        .when(is_json_object(config), "loaded")
        .otherwise("malformed")
    )


def resolve_requested_actions(requests: DataFrame) -> DataFrame:
    """Return the ordered actions for each logged request. Requests with a malformed configuration have none."""
    export = F.col("export_format")
    no_ingest = F.col("no_scrape")
    should_continue = ~(F.col("show_stats") & export.isNull() & ~no_ingest)
    candidates = F.array(
        F.when(F.col("clean_first"), "reset").otherwise("open"),
        F.when(F.col("show_stats"), "stats"),
        F.when(should_continue & ~no_ingest, "ingest"),
        *(F.when(export.isin(name, ALL_FORMATS), f"export_{name}") for name in FORMATS),
        F.when(should_continue, "stats"),
    )
    actions = F.when(F.col("config_state") == "malformed", F.array()).otherwise(
        F.array_compact(candidates)
    )
    with_config_state = requests.withColumn("config_state", _config_state())
    return with_config_state.select(
        "request_id", "config_state", actions.alias("actions")
    )


def resolve_requested_sources(requests: DataFrame, sites: Sites) -> DataFrame:
    """Return the sources selected by each logged request.

    Explicit source names take precedence, then the request's configuration, then the enabled sources.
    """
    requested = F.col("source_names")
    configured = variant_to_string_array(
        parse_json_object(F.col("config_json"), struct_of(universities=VariantType()))[
            "universities"
        ]
    )
    is_explicit = (F.size(requested) > 0) & ~F.array_contains(
        F.array_compact(requested), ALL_SOURCES
    )
    chosen_by = (
        F.when(is_explicit, "call")
        .when(F.col("config_json").isNotNull(), "config")
        .otherwise("default")
    )
    source_names = F.array_distinct(
        F.array_compact(F.when(is_explicit, requested).otherwise(configured))
    )
    # A request with no names or configuration gets a null join key, which matches every enabled source.
    request_keys = F.when(
        F.col("chosen_by") == "default", F.array(F.lit(None))
    ).otherwise(source_names)
    exploded_requests = (
        requests.where(_config_state() != "malformed")
        .withColumn("chosen_by", chosen_by)
        .select("request_id", "chosen_by", F.explode(request_keys).alias("wish"))
    )

    urls = sites.listing_urls.select("source_name", "url").distinct()
    sources = with_child_count(
        sites.sources.where(sites.has_known_layout()),
        urls,
        "source_name",
        "listing_count",
    )
    source_keys = F.when(
        F.col("enabled"), F.array("source_name", F.lit(None))
    ).otherwise(F.array("source_name"))
    selected = lookup_join(
        sources.withColumn("wish", F.explode(source_keys)),
        exploded_requests,
        "wish",
        "inner",
    )
    return selected.select(
        "request_id", "source_name", "layout", "chosen_by", "listing_count"
    )
