"""Attribute unexpected errors to their sources so that a run can skip those sources and continue."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.operators.keyed import union_all, unnest
from courseloom.plans.builders import PAGE_ERROR, format_error
from courseloom.plans.layouts import CARDS, has_layout
from courseloom.plans.listings import get_distinct_courses, read_listing_pages
from courseloom.plans.sites import Sites


def find_failing_layouts(sites: Sites, captures: DataFrame) -> dict[str, str]:
    """Map each layout whose expressions raise to its error message. Call this after a combined read has failed.

    A layout is reported only if a built-in layout can read the same pages, so that infrastructure failures
    such as a missing file or a lost cluster are not attributed to a source.
    """
    layout_errors = {}
    for name, layout in sites.layouts.items():
        message = _get_parse_error(replace(sites, layouts={name: layout}), captures)
        if message and not _get_parse_error(
            replace(sites, layouts={name: CARDS}), captures
        ):
            layout_errors[name] = message
    return layout_errors


def _get_parse_error(sites: Sites, captures: DataFrame) -> str | None:
    try:
        get_distinct_courses(sites, read_listing_pages(sites, captures)).write.format(
            "noop"
        ).mode("append").save()
    except Exception as error:
        return format_error(error)
    return None


def exclude_layouts(sites: Sites, layout_errors: Mapping[str, str]) -> Sites:
    """Exclude sources that use a failing layout. `CARDS` replaces each such layout, as at least one is required."""
    sources = sites.sources.where(
        ~sites.only_layouts(*layout_errors).has_known_layout()
    )
    return replace(
        sites,
        sources=sources,
        layouts={**sites.layouts, **dict.fromkeys(layout_errors, CARDS)},
    )


def get_source_errors(
    sites: Sites, visits: DataFrame, layout_errors: Mapping[str, str]
) -> DataFrame | None:
    """Return each `source_name` whose layout failed or rejected a page, with the error message in `raised`.

    Return None if no layout failed and none has a builder that could reject a page.
    """
    errors = [
        sites.sources.where(has_layout(name)).withColumn("raised", F.lit(message))
        for name, message in layout_errors.items()
    ]
    if any(layout.builder for layout in sites.layouts.values()):
        rejected = unnest(visits, "dropped").where(
            F.col("reason").startswith(PAGE_ERROR)
        )
        errors.append(
            rejected.withColumn(
                "raised", F.substr("reason", F.lit(len(PAGE_ERROR) + 1))
            )
        )
    if not errors:
        return None
    return (
        union_all(errors, fill_missing=True)
        .groupBy("source_name")
        .agg(F.min("raised").alias("raised"))
    )
