"""Process captured pages independently of the source registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions.captures import (
    CAPTURE_ORDER,
    GOOD,
    capture_outcome,
    is_good_capture,
)
from courseloom.functions.text import clean_text
from courseloom.functions.urls import resolve_url, site_root
from courseloom.operators.keyed import (
    with_bloom_match_flag,
    lookup_join,
    semi_join,
    unnest,
)
from courseloom.operators.markup import parse_pages
from courseloom.operators.selectors import (
    Selector,
    get_attribute,
    find_all,
    find_first,
    href_of,
    parse_for_selectors,
    get_raw_text,
    text_of,
)
from courseloom.sources.store import Changes, Upsert

FAILED_CAPTURES = "failed_captures"

# HTML tags used by the built-in layouts.
LISTING_TAGS = ("a", "div", "article", "h2", "h3", "h4")


def get_capture_outcomes(captures: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated captures with their `outcome` and any extra `columns`. Page bodies are not shuffled."""
    return captures.select(
        "capture_id", "url", "fetched_at", capture_outcome().alias("outcome"), *columns
    ).distinct()


def tag_captures(captures: DataFrame, listing_urls: DataFrame) -> DataFrame:
    """Join capture outcomes to `listing_urls`, producing one row per capture, `source_name` and `tag`."""
    return lookup_join(
        get_capture_outcomes(captures), listing_urls.distinct(), "url", "inner"
    )


def quarantine_failed_captures(outcomes: DataFrame) -> Changes:
    """Build the upsert that quarantines the failed captures in `outcomes`."""
    failed = outcomes.where(F.col("outcome") != GOOD).select(
        "capture_id", "url", "fetched_at", "outcome"
    )
    return {FAILED_CAPTURES: Upsert(failed.distinct(), ["capture_id"])}


def prefilter_latest_captures(captures: DataFrame, among: DataFrame) -> DataFrame:
    """Prefilter to the latest successful capture of each `url` in `among`, using a Bloom filter.

    Use this before work that is too expensive to run on every capture. To avoid shuffling page bodies, a few
    false positives are kept; the caller removes them from its parsed output using `CAPTURE_ORDER`.
    """
    successful = captures.where(is_good_capture())
    latest = successful.groupBy("url").agg(
        F.max(F.struct(*CAPTURE_ORDER))["capture_id"].alias("capture_id")
    )
    target_ids = semi_join(latest, among.select("url").distinct(), "url")
    return (
        with_bloom_match_flag(successful, target_ids, "capture_id", "is_likely")
        .where("is_likely")
        .drop("is_likely")
    )


def flag_possible_duplicates(captures: DataFrame, df: DataFrame) -> DataFrame:
    """Add `may_repeat`: true if `capture_id` is duplicated in `captures` or is a Bloom filter false positive."""
    duplicate_ids = captures.groupBy("capture_id").count().where(F.col("count") > 1)
    return with_bloom_match_flag(df, duplicate_ids, "capture_id", "may_repeat")


def _deduplicate_by_capture_id(captures: DataFrame, df: DataFrame) -> DataFrame:
    """Deduplicate `df` by `capture_id`, shuffling only the rows whose ID may be duplicated in `captures`."""
    flagged = flag_possible_duplicates(captures, df)
    may_repeat = F.col("may_repeat")
    return (
        flagged.where(~may_repeat)
        .union(flagged.where(may_repeat).dropDuplicates(["capture_id"]))
        .drop("may_repeat")
    )


def extract_elements(
    captures: DataFrame, tags: Sequence[str] = LISTING_TAGS
) -> DataFrame:
    """Return one row per HTML element matching `tags` in each successful capture."""

    def to_struct(element: Column) -> Column:
        return F.struct(
            *(element[field].alias(field) for field in ("pos", "end_pos", "depth")),
            element["tag"].alias("element"),
            get_attribute(element, "class").alias("class_attr"),
            get_attribute(element, "href").alias("href"),
            get_raw_text(element).alias("text"),
        )

    # Deduplicate before parsing, since a page is smaller than its exploded element rows.
    pages = _deduplicate_by_capture_id(
        captures, captures.where(is_good_capture()).select("capture_id", "html")
    )
    elements = parse_pages(pages, tags).select(
        "capture_id", F.inline(F.transform("elements", to_struct))
    )
    return elements.withColumn("text", clean_text("text"))


def find_matching_links(captures: DataFrame, pattern: str) -> DataFrame:
    """Return the links in successful captures whose href contains a match for the regex `pattern`."""
    selector = Selector("a", pattern=pattern)

    def to_struct(link: Column) -> Column:
        # Only links are parsed, so the element position is also the link number.
        return F.struct(
            link["pos"].alias("link_no"),
            href_of(link).alias("href"),
            text_of(link).alias("link_text"),
        )

    pages = parse_for_selectors(
        captures.where(is_good_capture()).select("capture_id", "url", "html"),
        [selector],
    )
    matches = pages.select(
        "capture_id", "url", F.transform(find_all(selector), to_struct).alias("links")
    ).distinct()
    return unnest(matches, "links").select(
        "capture_id", "link_no", "url", "href", "link_text"
    )


def extract_links(pages: DataFrame, links: Selector, title: Selector) -> DataFrame:
    """Extract the `links` and `title` from generic web pages, resolving each link against the page's site root."""

    def to_struct(link: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("item_no"),
            text_of(link).alias("link_text"),
            href_of(link).alias("href"),
        )

    parsed = parse_for_selectors(
        pages.select("page_id", site_root(F.col("url")).alias("root"), "html"),
        [links, title],
    )
    matches = parsed.select(
        "page_id",
        "root",
        text_of(find_first(title)).alias("page_title"),
        F.transform(find_all(links), to_struct).alias("links"),
    )
    link_url = F.when(
        F.col("root").isNotNull(), resolve_url(F.col("root"), F.col("href"))
    )
    return unnest(matches, "links").select(
        "page_id", "item_no", "link_text", link_url.alias("link_url"), "page_title"
    )
