"""Check that Python worker memory does not grow with partition size, using synthetic pages."""

import tracemalloc
from itertools import chain

import pytest

from courseloom.operators import distances
from courseloom.queries.monitoring import (
    course_listing_spells,
    link_depth_from_listings,
)
from courseloom.queries.runs import clean_run_with_exports
from courseloom.queries.saving import retire_withdrawn_courses
from tests.awkward_tables import (
    make_capture,
    make_link_items,
    make_listing,
    make_source,
)
from tests.support import parse_utc, collect_as_dict, write_tables

SITE_URL = "https://oak.example"
DAYS, PAGE_BYTES = 28, 500_000


@pytest.fixture
def large_pages(tmp_path) -> str:
    """Write daily captures of a listing that includes Law every day and Latin for the first ten days."""

    def make_page(day: int) -> str:
        items = [("Law", "law"), ("Latin", "latin")] if day <= 10 else [("Law", "law")]
        return f"<p>{day} {'x' * PAGE_BYTES}</p>{make_link_items(*items)}"

    def make_stored_course(code: str) -> dict:
        course = {
            "degree_course_code": code,
            "degree_course_name": code.title(),
            "last_updated": parse_utc("2024-01-01"),
        }
        return course | {
            "university_id": "UOAK",
            "website_course": f"{SITE_URL}/{code}",
        }

    return write_tables(
        tmp_path / "data",
        site_sources=[make_source("oak", "links")],
        listing_urls=[make_listing("oak", f"{SITE_URL}/list")],
        page_captures=[
            make_capture(day, f"{SITE_URL}/list", f"2025-01-{day:02d}", make_page(day))
            for day in range(1, DAYS + 1)
        ],
        degree_courses=map(make_stored_course, ["law", "latin"]),
    )


@pytest.fixture
def assert_small_batches(spark, monkeypatch):
    """Return a function asserting that all pages reached Python workers in Arrow batches of at most 5 MB."""
    total_bytes = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_batches.add(int(batch.nbytes > 5_000_000))
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    def check_batch_sizes() -> None:
        assert total_bytes.value > DAYS * PAGE_BYTES
        assert oversized_batches.value == 0

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return check_batch_sizes


def test_retirement_reads_large_pages_in_small_batches(
    spark, large_pages, assert_small_batches
):
    courses_df = retire_withdrawn_courses(spark, large_pages)
    assert collect_as_dict(courses_df, "degree_course_code", "retired") == {
        "law": False,
        "latin": True,
    }
    assert_small_batches()


def test_link_depth_reads_large_pages_in_small_batches(
    spark, large_pages, assert_small_batches
):
    assert collect_as_dict(
        link_depth_from_listings(spark, large_pages), "url", "depth"
    ) == {f"{SITE_URL}/list": 0}
    assert_small_batches()


def test_partition_search_keeps_one_candidate_path_per_node_regardless_of_fan_in():
    edge = 0, None, "hub", None, None, None, "leaf"
    candidate_paths = (
        (0, "", "hub", 1 + n % 3, f"site{n:06d}", True, None)
        for n in range(100_000, 0, -1)
    )

    tracemalloc.start()
    try:
        paths = list(
            distances._search_partition([("hub", 0)], 0, chain([edge], candidate_paths))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert paths == [
        (0, "", "hub", 1, "site000003", False),
        (0, "", "leaf", 2, "site000003", False),
    ]
    assert peak_bytes < 1_000_000


def test_listing_intervals_span_small_batches_of_large_pages(
    spark, large_pages, assert_small_batches
):
    intervals_df = course_listing_spells(spark, large_pages).select(
        "degree_course_name", "first_capture_id", "captures"
    )
    assert sorted(intervals_df.collect()) == [("Latin", 1, 10), ("Law", 1, DAYS)]
    assert_small_batches()


def test_clean_run_reads_large_pages_in_small_batches(
    spark, large_pages, assert_small_batches
):
    totals_df = clean_run_with_exports(spark, large_pages).where(
        "metric IN ('universities', 'courses')"
    )
    assert collect_as_dict(totals_df, "metric", "value") == {
        "universities": 1,
        "courses": 2,
    }
    assert_small_batches()
