"""Crawl and site monitoring: fetch failures, listing changes, redesigns and the crawl frontier."""

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans import fetching, listing_history, scripted_sites
from courseloom.plans.layouts import SCRIPT_FEED, TABLE_ROWS, register
from courseloom.plans.sites import Sites
from courseloom.sources.tables import Tables


def listing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing page's latest usable capture and the number of failed fetches since."""
    tables = Tables(spark, data_dir)
    return fetching.compute_listing_freshness(
        tables["listing_urls"], tables["page_captures"]
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive fetch failures for each URL, with their recovery times."""
    return fetching.find_outages(Tables(spark, data_dir)["page_captures"])


def approx_fetch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time and page size quantiles, for setting timeouts and sizing the parsing workload."""
    return fetching.estimate_fetch_quantiles(Tables(spark, data_dir)["page_captures"])


def course_link_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored course's link against the latest fetch of that URL."""
    tables = Tables(spark, data_dir)
    return fetching.check_link_health(tables["degree_courses"], tables["page_captures"])


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-host queue of course pages that are linked from listings but were never fetched successfully."""
    tables = Tables(spark, data_dir)
    return fetching.build_crawl_frontier(Sites.of(tables), tables["page_captures"])


def link_depth_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link depth from a registered listing to each captured page, such as a paginated results page."""
    tables = Tables(spark, data_dir)
    return fetching.compute_link_depths(tables["listing_urls"], tables["page_captures"])


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses added, removed or renamed between consecutive captures of each listing page."""
    tables = Tables(spark, data_dir)
    return listing_history.diff_consecutive_captures(
        Sites.of(tables), tables["page_captures"]
    )


def course_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods during which each course appeared on a listing page."""
    tables = Tables(spark, data_dir)
    return listing_history.find_listing_periods(
        Sites.of(tables), tables["page_captures"]
    )


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which selector matches on each site per month, to detect redesigns that break extraction."""
    tables = Tables(spark, data_dir)
    return listing_history.track_monthly_selectors(
        Sites.of(tables), tables["page_captures"]
    )


def fetch_mode_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources need expensive browser rendering to show courses and which work with plain fetches."""
    tables = Tables(spark, data_dir)
    sites = Sites.of(
        tables, register("feed", SCRIPT_FEED, register("rows", TABLE_ROWS))
    )
    return scripted_sites.recommend_fetch_modes(sites, tables["page_captures"])


def reconcile_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored catalogue with the current listings to find new and withdrawn courses."""
    tables = Tables(spark, data_dir)
    return listing_history.reconcile(
        Sites.of(tables), tables["page_captures"], tables["degree_courses"]
    )
