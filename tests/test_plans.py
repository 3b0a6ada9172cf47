"""Physical plan checks for performance regressions that would only show up on large data."""

import re

import pytest

from courseloom.queries.registry import QUERIES
from tests.support import find_exchanges_with_column, get_final_plan, get_physical_plan


@pytest.fixture
def plan_of(spark, awkward_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_final_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "clean_text",
        "extract_number",
        "classify_area_general",
        "tuition_fee_ranges",
        "extract_generic_pages",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_statistics_report_scans_courses_once_and_prunes_columns(plan_of):
    read_schemas = sorted(
        re.findall(
            "ReadSchema: struct<(.*)>",
            plan_of("statistics_report").replace(":string", ""),
        )
    )
    assert read_schemas == [
        "",
        "course_area,university_id",
        "university_id,university_name",
    ]


def test_source_filters_are_pushed_down(plan_of):
    pushed_filters = ",".join(
        re.findall("PushedFilters: (.*), ReadSchema", plan_of("listed_courses_by_area"))
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(layout",
            "EqualTo(enabled,true)",
            "IsNotNull(university_name)",
        )
    )


def test_top_universities_applies_partial_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_universities_per_area"))


def test_listing_freshness_scans_html_once(plan_of):
    assert len(re.findall("FileScan.*html", plan_of("listing_freshness"))) == 1


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_catalogue",
        "link_depth_from_listings",
        "paginated_listing_courses",
        "learnt_layout_courses",
        "refresh_configured_layouts",
    ],
)
def test_html_is_not_shuffled_or_broadcast(
    spark, awkward_dir, as_if_large, written_plans, name
):
    assert not find_exchanges_with_column(
        "html", get_physical_plan(QUERIES[name](spark, awkward_dir)), *written_plans
    )


def test_html_elements_shuffles_only_potential_duplicate_bodies(
    spark, awkward_dir, as_if_large
):
    # The page body is shuffled as the aggregation buffer of first().
    (shuffle,) = find_exchanges_with_column(
        "first", get_physical_plan(QUERIES["html_elements"](spark, awkward_dir))
    )
    assert re.search("Filter.*_bits", shuffle)


def test_rule_classification_scans_courses_once(plan_of):
    assert (
        len(
            re.findall(
                "FileScan.*degree_course_name", plan_of("classify_by_rules_table")
            )
        )
        == 1
    )


def test_select_with_fallback_avoids_sort_and_compares_only_potential_duplicates(
    spark, awkward_dir, as_if_large
):
    plan = get_physical_plan(QUERIES["select_with_fallback"](spark, awkward_dir))
    _, dedup_exchange = find_exchanges_with_column("items", plan)
    assert re.search("Filter.*may_repeat", dedup_exchange)
    assert re.search(r"\w+Join", plan.toString())[0] == "ShuffledHashJoin"
