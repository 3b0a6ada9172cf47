"""Course extraction from listing pages. Covers all sources with a known layout, whether or not they are enabled."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from courseloom.operators.feeds import Feed
from courseloom.plans import listings
from courseloom.plans.layouts import SCRIPT_FEED, TABLE_ROWS, register
from courseloom.plans.listings import COURSE_IDENTITY, DROPPED_ITEMS, read_listing_pages
from courseloom.plans.pagination import follow_listings
from courseloom.plans.sites import Sites
from courseloom.plans.statistics import count_by_area
from courseloom.queries.workspace import write_tables
from courseloom.schemas import COURSE_FIELDS
from courseloom.sources.scratch import materialise
from courseloom.sources.store import Store
from courseloom.sources.tables import Tables


def select_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing items with their heading and link, using the layout's primary selector or its fallback."""
    tables = Tables(spark, data_dir)
    return listings.extract_items(Sites.of(tables), tables["page_captures"])


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each href on a source's listing pages to an absolute URL against the source's site root."""
    tables = Tables(spark, data_dir)
    return listings.resolve_listing_links(Sites.of(tables), tables["page_captures"])


def build_link_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build course rows from all captures of `links` sites, deriving the degree level from the listing."""
    tables = Tables(spark, data_dir)
    sites = Sites.of(tables).only_layouts("links")
    return listings.extract_course_occurrences(
        sites, read_listing_pages(sites, tables["page_captures"])
    )


def build_card_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build course rows from all captures of `cards` sites, deriving the degree level from the course name."""
    tables = Tables(spark, data_dir)
    sites = Sites.of(tables).only_layouts("cards")
    return listings.extract_course_occurrences(
        sites, read_listing_pages(sites, tables["page_captures"])
    )


def first_ten_per_page(
    spark: SparkSession, data_dir: str, item_limit: int = 10
) -> DataFrame:
    """Extract courses from the first `item_limit` items of each listing page, as a trial run."""
    tables = Tables(spark, data_dir)
    sites = Sites.of(tables)
    courses = listings.extract_course_occurrences(
        sites, read_listing_pages(sites, tables["page_captures"]), item_limit
    )
    detail_columns = [
        "degree_course_name",
        "website_course",
        "degree_course_type",
        "course_area",
    ]
    return courses.select(
        "capture_id", "source_name", "tag", "item_no", *detail_columns
    )


def quarantine_bad_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine items that yield no course, with the reason, so that the site's rules can be fixed."""
    tables = Tables(spark, data_dir)
    sites = Sites.of(tables)
    pages = read_listing_pages(sites, tables["page_captures"])
    return write_tables(
        tables,
        listings.quarantine_dropped_items(listings.build_source_visits(sites, pages)),
    )[DROPPED_ITEMS]


def stable_course_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed course with a readable, deterministic code, so that reruns update the same row."""
    tables = Tables(spark, data_dir)
    sites = Sites.of(tables)
    courses = listings.get_distinct_courses(
        sites, read_listing_pages(sites, tables["page_captures"])
    )
    return courses.select(
        *COURSE_IDENTITY,
        "code_prefix",
        "degree_course_code",
        "first_seen_at",
        "last_seen_at"
    )


def custom_layout_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract courses from enabled sources, with a table-row layout registered alongside the built-in layouts."""
    tables = Tables(spark, data_dir)
    sites = Sites(
        tables["site_sources"].where("enabled"),
        tables["listing_urls"],
        register("rows", TABLE_ROWS),
    )
    courses = listings.count_captures_per_course(sites, tables["page_captures"])
    return courses.select(
        *COURSE_IDENTITY, "layout", "degree_course_type", "course_area", "captures"
    )


def embedded_feed_courses(
    spark: SparkSession, data_dir: str, feed: Feed = SCRIPT_FEED.feed
) -> DataFrame:
    """Extract courses from the JSON embedded in feed sites' scripts, quarantining unparseable feeds and entries."""
    tables = Tables(spark, data_dir)
    sites = Sites.of(tables, {"feed": replace(SCRIPT_FEED, feed=feed)})
    pages = materialise(read_listing_pages(sites, tables["page_captures"]))
    write_tables(
        tables,
        listings.quarantine_dropped_items(listings.build_source_visits(sites, pages)),
    )
    return listings.get_distinct_courses(sites, pages).select(
        "source_name", "tag", *COURSE_FIELDS, "last_seen_at"
    )


def paginated_listing_courses(
    spark: SparkSession, data_dir: str, report_to: Store | None = None
) -> DataFrame:
    """Extract courses from all pages of each listing, and record which subsequent pages were found or missing."""
    tables = Tables(spark, data_dir)
    courses, found_urls, missing_urls = follow_listings(
        Sites.of(tables), tables["page_captures"]
    )
    write_tables(
        tables,
        {"found_listing_urls": found_urls, "missing_listing_urls": missing_urls},
        report_to,
    )
    return courses


def listed_courses_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses per area that a refresh would save. This is a dry run and writes nothing."""
    tables = Tables(spark, data_dir)
    sites = Sites.of(tables).running()
    return count_by_area(
        listings.get_distinct_courses(
            sites, read_listing_pages(sites, tables["page_captures"])
        )
    )
