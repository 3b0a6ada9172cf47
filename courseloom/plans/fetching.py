"""Crawl monitoring: freshness, failures, latency and the crawl frontier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.captures import (
    CAPTURE_ORDER,
    GOOD,
    capture_outcome,
    is_good_capture,
)
from courseloom.functions.urls import host_of, is_http_url, resolve_url, strip_fragment
from courseloom.operators.distances import compute_shortest_paths
from courseloom.operators.keyed import latest_per_key, lookup_join, semi_join, anti_join
from courseloom.operators.selectors import LINK, href_of, parse_for_selectors
from courseloom.operators.sequences import Sequences
from courseloom.plans.listings import identify, get_distinct_items, read_listing_pages
from courseloom.plans.pages import get_capture_outcomes
from courseloom.plans.sites import Sites
from courseloom.sources.scratch import materialise

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for `percentile_approx`: the maximum relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_listing_freshness(
    listing_urls: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return the last successful capture and the number of failures since, per source and listing URL."""
    fetches = get_capture_outcomes(captures)
    sort_key = F.struct(*CAPTURE_ORDER)
    is_success = F.col("outcome") == GOOD
    totals = fetches.groupBy("url").agg(
        F.count("*").alias("captures"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(is_success, sort_key)).alias("last_good"),
    )
    is_after_last_success = F.col("last_good").isNull() | (
        sort_key > F.col("last_good")
    )
    url_stats = (
        lookup_join(fetches, totals, "url")
        .groupBy(totals.columns)
        .agg(F.count_if(is_after_last_success).alias("failures_since"))
    )
    return (
        lookup_join(
            listing_urls.select("source_name", "url").distinct(), url_stats, "url"
        )
        .fillna(0, ["captures", "failures_since"])
        .withColumns(
            {
                "last_good_id": F.col("last_good.capture_id"),
                "last_good_at": F.col("last_good.fetched_at"),
            }
        )
        .select(
            "source_name",
            "url",
            "captures",
            "last_fetched_at",
            "last_good_id",
            "last_good_at",
            "failures_since",
        )
    )


def find_outages(captures: DataFrame) -> DataFrame:
    """Return each run of consecutive failed captures of a URL, with its recovery time if it has ended."""
    is_success = F.col("outcome") == GOOD
    sort_key = F.struct(*CAPTURE_ORDER)
    fetches = Sequences.of(
        get_capture_outcomes(captures, "status"), ["url"], CAPTURE_ORDER
    )
    # Gaps and islands: a run of failures and the capture that ends it share the same count of prior successes.
    prior_successes = F.col("running_total") - is_success.cast("int")
    return (
        fetches.annotate(running_total=is_success.cast("int"))
        .rows.groupBy("url", prior_successes)
        .agg(
            F.min(F.when(~is_success, sort_key)).alias("first"),
            F.max(
                F.when(~is_success, sort_key.withField("status", F.col("status")))
            ).alias("last"),
            F.count_if(~is_success).alias("failures"),
            F.max(F.when(is_success, F.col("fetched_at"))).alias("recovered_at"),
        )
        .where(F.col("failures") > 0)
        .select(
            F.col("first.capture_id").alias("first_capture_id"),
            "url",
            F.col("first.fetched_at").alias("started_at"),
            F.col("last.fetched_at").alias("last_failed_at"),
            F.col("last.status").alias("last_status"),
            "failures",
            "recovered_at",
        )
    )


def check_link_health(courses: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the outcome of the latest fetch of each course's page."""
    fetches = captures.select(
        "url", *CAPTURE_ORDER, "status", capture_outcome().alias("outcome")
    )
    links = courses.select(
        "degree_course_code",
        F.nullif(strip_fragment("website_course"), F.lit("")).alias("url"),
    )
    unfetched_state = F.when(F.col("url").isNull(), "no_link").otherwise("unchecked")
    return lookup_join(
        links, latest_per_key(fetches, "url", CAPTURE_ORDER), "url"
    ).select(
        "degree_course_code",
        F.coalesce("outcome", unfetched_state).alias("link_state"),
        "capture_id",
        "status",
        F.col("fetched_at").alias("checked_at"),
    )


def build_crawl_frontier(sites: Sites, captures: DataFrame) -> DataFrame:
    """Build per-host queues of listed course pages with no successful capture: fewest attempts first, then oldest."""
    listed_courses = identify(
        sites, get_distinct_items(read_listing_pages(sites, captures)), per_tag=False
    )
    targets = listed_courses.groupBy(
        strip_fragment("website_course").alias("target")
    ).agg(F.min("first_seen_at").alias("first_seen_at"))
    attempts = get_capture_outcomes(captures).groupBy(F.col("url").alias("target"))
    attempts = attempts.agg(
        F.count("*").alias("failed_attempts"),
        F.some(F.col("outcome") == GOOD).alias("fetched"),
    )
    pending = (
        lookup_join(targets, attempts, "target")
        .fillna({"failed_attempts": 0, "fetched": False})
        .where(is_http_url(F.col("target")) & ~F.col("fetched"))
        .select(
            "target",
            host_of(F.col("target")).alias("host"),
            "first_seen_at",
            "failed_attempts",
        )
    )
    queues = Sequences.of(
        pending, ["host"], ["failed_attempts", "first_seen_at", "target"]
    )
    return queues.annotate(running_total=F.lit(1)).rows.withColumnRenamed(
        "running_total", "queue_no"
    )


def compute_link_depths(listing_urls: DataFrame, captures: DataFrame) -> DataFrame:
    """Compute the link depth of each successfully captured page from the nearest registered listing."""
    parsed = parse_for_selectors(
        captures.where(is_good_capture()).select("url", *CAPTURE_ORDER, "html"), [LINK]
    )
    hrefs = F.array_distinct(F.transform("elements", href_of)).alias("hrefs")
    versions = parsed.select(F.col("url").alias("node"), *CAPTURE_ORDER, hrefs)
    pages = materialise(latest_per_key(versions, "node", CAPTURE_ORDER))
    nodes = pages.select("node")
    listings = listing_urls.select(F.col("url").alias("node")).distinct()

    target = strip_fragment(resolve_url(F.col("node"), F.col("href")))
    links = pages.select("node", F.explode("hrefs").alias("href")).select(
        "node", target.alias("target")
    )
    edges = semi_join(
        links, anti_join(nodes, listings, "node").toDF("target"), "target"
    )
    distances = compute_shortest_paths(semi_join(nodes, listings, "node"), edges)
    return nodes.join(distances, "node", "left").toDF("url", "depth", "origin_url")


def estimate_fetch_quantiles(captures: DataFrame) -> DataFrame:
    """Estimate quantiles of response time and page size per fetch mode. Sizes cover successful captures only."""
    html_length = F.when(is_good_capture(), F.length("html")).alias("html_length")
    metrics = captures.select(
        "capture_id", "fetch_mode", "elapsed_ms", html_length
    ).distinct()
    value = F.col("value").cast("bigint")
    estimates = F.percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        metrics.unpivot("fetch_mode", ["elapsed_ms", "html_length"], "measure", "value")
        .where(value.isNotNull())
        .groupBy("fetch_mode", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(value).alias("max_value"),
        )
    )
