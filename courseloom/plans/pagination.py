"""Traverse paginated listings by following their next-page links."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.captures import is_good_capture
from courseloom.functions.urls import resolve_url, strip_fragment
from courseloom.operators.distances import compute_shortest_paths
from courseloom.operators.keyed import lookup_join, anti_join
from courseloom.operators.selectors import Selector
from courseloom.plans.listings import (
    COURSE_IDENTITY,
    LISTING,
    extract_courses,
    get_latest_pages,
    read_pages,
)
from courseloom.plans.sites import Sites
from courseloom.sources.scratch import materialise

NEXT_PAGE = Selector("a", attribute="rel", pattern=r"\Anext\z")


class PaginationResult(NamedTuple):
    """The result of traversing paginated listings.

    courses         one row per course, with its level, area, nearest `page_url` and the `hops` to that page
    found_pages     subsequent pages that are captured but not registered, in the `listing_urls` schema
    missing_pages   next pages that have no successful capture and still need fetching, in the same schema
    """

    courses: DataFrame
    found_pages: DataFrame
    missing_pages: DataFrame


def follow_listings(
    sites: Sites, captures: DataFrame, next_page: Selector = NEXT_PAGE
) -> PaginationResult:
    """Follow pagination per source and tag, using each page's latest successful capture, with no depth limit.

    Any URL may turn out to be a subsequent page, so all are parsed in a single scan with every named layout.
    The graph traversal then shuffles only URLs.
    """
    routed = captures.where(is_good_capture()).withColumn(
        "layouts", F.lit(list(sites.layouts))
    )
    pages = get_latest_pages(
        read_pages(sites.layouts, routed, next_href=next_page), "courses", "next_href"
    )
    next_url = strip_fragment(resolve_url(F.col("url"), F.col("next_href"))).alias(
        "next_url"
    )
    pages = materialise(pages.select(*LISTING, "courses", next_url))

    seeds = sites.listings(per_tag=True).selectExpr(
        "to_json(struct(source_name, tag)) AS walk", "url AS node"
    )
    distances = compute_shortest_paths(
        seeds, pages.selectExpr("url AS node", "next_url AS target").dropna()
    ).select(
        F.from_json("walk", "source_name string, tag string").alias("walk"),
        F.col("node").alias("url"),
        F.col("depth").alias("hops"),
    )
    visits = lookup_join(
        distances.select("walk.*", "url", "hops"), sites.sources, "source_name"
    )
    reachable = materialise(lookup_join(visits, pages, LISTING, "inner"))

    nearest_page = F.min(F.struct("hops", "url"))
    courses = extract_courses(sites.layouts, reachable).groupBy(
        *COURSE_IDENTITY, "degree_course_type", "course_area"
    )
    next_links = (
        reachable.select("source_name", F.col("next_url").alias("url"), "tag")
        .dropna()
        .distinct()
    )
    return PaginationResult(
        courses.agg(
            nearest_page["url"].alias("page_url"), nearest_page["hops"].alias("hops")
        ),
        reachable.where(F.col("hops") > 0).select("source_name", "url", "tag"),
        anti_join(next_links, pages, "url"),
    )
