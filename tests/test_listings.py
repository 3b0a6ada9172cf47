"""Tests for extracting courses from listing pages, using synthetic sites and markup."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from courseloom.operators.feeds import Feed
from courseloom.operators.selectors import Selector
from courseloom.plans import sites as sites_module
from courseloom.plans.layouts import (
    BUILT_IN_LAYOUTS,
    CARDS,
    SCRIPT_FEED,
    Layout,
    register,
)
from courseloom.plans.listings import (
    DROPPED_ITEMS,
    extract_course_occurrences,
    get_distinct_courses,
    quarantine_dropped_items,
    read_listing_pages,
    build_source_visits,
)
from courseloom.plans.sites import Sites
from courseloom.queries import listings
from courseloom.sources.tables import Tables
from tests.awkward_tables import (
    make_capture,
    make_link_items,
    make_listing,
    make_source,
)
from tests.brute_force import BruteForce
from tests.support import (
    assert_same_rows,
    find_exchanges_with_column,
    collect_as_dict,
    get_physical_plan,
    table,
    write_tables,
)


def extract_courses_from_html(
    spark,
    html: str,
    layout: str = "links",
    layouts=BUILT_IN_LAYOUTS,
    item_limit: int | None = None,
):
    url = "https://oak.example/deep/list"
    sources = [make_source("oak", layout)]
    urls = [make_listing("oak", url)]
    sites = Sites(
        table(spark, "site_sources", sources),
        table(spark, "listing_urls", urls),
        layouts,
    )
    pages = read_listing_pages(
        sites, table(spark, "page_captures", [make_capture(1, url, "2025-01-01", html)])
    )
    return extract_course_occurrences(sites, pages, item_limit)


def test_dropped_items_count_towards_item_limit(spark):
    invalid_item = '<div class="course-item">no link</div>'
    html = "".join(
        (
            invalid_item
            if item_no in (2, 5)
            else make_link_items(("Law", f"law-{item_no}"))
        )
        for item_no in range(1, 13)
    )
    expected = {
        item_no: f"https://oak.example/law-{item_no}"
        for item_no in (1, 3, 4, 6, 7, 8, 9, 10)
    }
    assert (
        collect_as_dict(
            extract_courses_from_html(spark, html, item_limit=10),
            "item_no",
            "website_course",
        )
        == expected
    )


def test_invalid_primary_match_still_disables_fallback_selector(spark):
    assert extract_courses_from_html(
        spark, '<div class="course-item"></div><a href="/en/study/law-degree">Law</a>'
    ).isEmpty()


def test_card_url_is_empty_without_link_and_site_root_without_href(spark):
    html = '<article class="course"><h2>None</h2></article><article class="course"><h2>Root</h2><a></a></article>'
    actual = collect_as_dict(
        extract_courses_from_html(spark, html, "cards"),
        "degree_course_name",
        "website_course",
    )
    assert actual == {"None": "", "Root": "https://oak.example"}


def test_custom_layout_applies_its_selectors_and_rules(spark):
    phd_layout = Layout(
        items=Selector("li", inside=Selector("ul", css_class="phd")),
        heading=Selector("em"),
        level=lambda name, tag: F.struct(
            F.lit("Doctorate").alias("level"), F.lit(4).cast("bigint").alias("years")
        ),
        areas={"Stars": ["astro"]},
        prefix_length=5,
    )
    html = '<ul><li><em>Menu</em></li></ul><ul class="phd"><li><em>Astronomy</em></li></ul>'
    (course,) = extract_courses_from_html(
        spark, html, "phd", register("phd", phd_layout)
    ).collect()
    assert (course.degree_course_type, course.degree_course_period_years) == (
        "Doctorate",
        4,
    )
    assert course.course_area == "Stars"
    assert course.degree_course_code.startswith("UOAK_ASTRO_")
    assert "phd" not in BUILT_IN_LAYOUTS


def test_register_rejects_duplicate_layout_name():
    with pytest.raises(ValueError, match="already registered"):
        register("links", CARDS)


def test_routing_slot_collisions_preserve_results_without_shuffling_html(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(sites_module, "ROUTING_SLOTS", 2)
    assert_same_rows(
        listings.stable_course_codes(spark, awkward_dir),
        BruteForce(awkward_dir).stable_course_codes(),
    )

    tables = Tables(spark, awkward_dir)
    courses_df = get_distinct_courses(
        Sites.of(tables), read_listing_pages(Sites.of(tables), tables["page_captures"])
    )
    assert not find_exchanges_with_column("html", get_physical_plan(courses_df))
    assert get_physical_plan(courses_df).toString().count("BroadcastExchange") == 1


def test_invalid_feeds_and_feed_items_are_quarantined(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    sites = Sites.of(tables, {"feed": SCRIPT_FEED})
    visits = build_source_visits(
        sites, read_listing_pages(sites, tables["page_captures"])
    )
    dropped_df = quarantine_dropped_items(visits)[DROPPED_ITEMS].rows
    assert sorted(
        dropped_df.select("capture_id", "item_no", "reason", "item_text").collect()
    ) == [
        (25, 4, "bad_href", '{"title":"Bad","path":"//[x"}'),
        (25, 5, "no_name", '{"path":"/no-name"}'),
        (25, 6, "no_name", None),
        (26, 0, "unreadable_feed", None),
    ]


def test_feed_is_located_by_variable_and_json_path(spark):
    layouts = register(
        "app",
        replace(SCRIPT_FEED, feed=Feed("window.DATA", "$.found.offers", "name", "url")),
    )
    html = '<script>window.DATA = {"name": "Site", "found": {"offers": [{"name": "Law", "url": "law"}]}}; go()</script>'
    actual = collect_as_dict(
        extract_courses_from_html(spark, html, "app", layouts),
        "degree_course_name",
        "website_course",
    )
    assert actual == {"Law": "https://oak.example/law"}


def test_captures_are_deduplicated_before_courses_are_shuffled(spark, tmp_path):
    url = "https://oak.example/list"
    html_with_duplicates = make_link_items(
        ("Law", "/law"),
        ("Art", "/art"),
        (" Law ", "law"),
        ("Law", "/evening"),
        ("Law", "/law"),
    )
    pages = {
        1: html_with_duplicates,
        2: html_with_duplicates,
        3: make_link_items(("Law", "./law")),
        4: "<p>closed</p>",
    }
    data_dir = write_tables(
        tmp_path,
        site_sources=[make_source("oak", "links")],
        listing_urls=[make_listing("oak", url)] * 2,
        page_captures=[
            make_capture(capture_id, url, "2025-01-01", pages[capture_id])
            for capture_id in (1, 2, 2, 2, 3, 4)
        ],
    )
    courses_df = listings.custom_layout_courses(spark, data_dir)
    expected = {
        "https://oak.example/law": 3,
        "https://oak.example/art": 2,
        "https://oak.example/evening": 2,
    }
    assert collect_as_dict(courses_df, "website_course", "captures") == expected
    plan = get_physical_plan(courses_df)
    assert not set(find_exchanges_with_column("capture_id", plan)) & set(
        find_exchanges_with_column("degree_course_name", plan)
    )
