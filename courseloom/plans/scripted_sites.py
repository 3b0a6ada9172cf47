"""Detect sites that render their listings with JavaScript, where a plain HTTP fetch returns no items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.captures import is_good_capture
from courseloom.operators.keyed import lookup_join
from courseloom.plans.listings import LISTING, join_sources, read_listing_pages
from courseloom.plans.sites import Sites

FETCH_MODES = ("http", "browser")


def recommend_fetch_modes(sites: Sites, captures: DataFrame) -> DataFrame:
    """Recommend a fetch mode for each source, with per-mode counts of successful captures and captures with items.

    `advice` is "http" if at least half of the HTTP captures contain items. Otherwise it is "browser" if any browser
    capture does, "try_browser" if there are no browser captures, and "check_selectors" if those have no items either.
    Sources with no data get "unknown_layout" (their pages are not parsed) or "no_good_capture".
    """
    pages = read_listing_pages(sites, captures.where(is_good_capture()), "fetch_mode")
    pages = pages.select("capture_id", *LISTING, "fetch_mode", "item_count").distinct()
    aggs = []
    for mode in FETCH_MODES:
        matches_mode = F.col("fetch_mode") == mode
        aggs.append(F.count_if(matches_mode).alias(f"{mode}_captures"))
        aggs.append(
            F.count_if(matches_mode & (F.col("item_count") > 0)).alias(
                f"{mode}_with_items"
            )
        )
    recommendation = (
        F.when(~sites.has_known_layout(), "unknown_layout")
        .when(
            F.col("http_captures") + F.col("browser_captures") == 0, "no_good_capture"
        )
        .when(F.try_divide("http_with_items", "http_captures") >= 0.5, "http")
        .when(F.col("browser_with_items") > 0, "browser")
        .when(F.col("browser_captures") == 0, "try_browser")
        .otherwise("check_selectors")
    )
    capture_counts = join_sources(sites, pages).groupBy("source_name").agg(*aggs)
    source_stats = lookup_join(
        sites.sources.select("source_name", "layout"), capture_counts, "source_name"
    ).fillna(0)
    return source_stats.withColumn("advice", recommendation).drop("layout")
