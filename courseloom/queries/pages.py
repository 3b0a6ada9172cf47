"""Queries over captured pages and their HTML."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.operators.selectors import Selector
from courseloom.plans import pages
from courseloom.plans.layouts import COURSE_LINK_PATTERN
from courseloom.queries.workspace import write_tables
from courseloom.sources.scratch import materialise
from courseloom.sources.tables import Tables

MENU_LINKS = Selector("a", inside=Selector("nav"))
ARTICLE_TITLE = Selector("h1 h2 h3", inside=Selector("article"))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture with its outcome and size. Failed captures are also written to a quarantine table."""
    tables = Tables(spark, data_dir)
    html_length = F.length("html").cast("bigint").alias("html_length")
    outcomes = materialise(
        pages.get_capture_outcomes(tables["page_captures"], html_length)
    )
    write_tables(tables, pages.quarantine_failed_captures(outcomes))
    return outcomes


def seed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture of a registered listing with every source and tag it is registered under."""
    tables = Tables(spark, data_dir)
    return pages.tag_captures(tables["page_captures"], tables["listing_urls"])


def html_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links, blocks and headings from successful captures as rows, tolerating malformed HTML."""
    return pages.extract_elements(Tables(spark, data_dir)["page_captures"])


def select_by_attr_regex(
    spark: SparkSession, data_dir: str, pattern: str = COURSE_LINK_PATTERN
) -> DataFrame:
    """Return the links in successful captures whose URL contains a match for the regex `pattern`."""
    return pages.find_matching_links(Tables(spark, data_dir)["page_captures"], pattern)


def extract_generic_pages(
    spark: SparkSession,
    data_dir: str,
    links: Selector = MENU_LINKS,
    title: Selector = ARTICLE_TITLE,
) -> DataFrame:
    """Extract links and titles from a generic table of web pages. Defaults to menu links and article titles."""
    return pages.extract_links(Tables(spark, data_dir)["pages"], links, title)
