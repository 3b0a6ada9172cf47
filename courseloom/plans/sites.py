"""The source registry: the configured sites, which of them are active, and their listing URLs."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.operators.keyed import lookup_join, semi_join
from courseloom.plans.layouts import (
    BUILT_IN_LAYOUTS,
    CARDS,
    CUSTOM_LAYOUT,
    Layouts,
    has_layout,
)
from courseloom.sources.tables import TableSet

# The listings are broadcast as a set of layout names per hash slot, which totals at most about 100 MB.
ROUTING_SLOTS = 1 << 20

IGNORED = "ignored"
SKIPPED = "skipped"
FAILED = "failed"


@dataclass(frozen=True)
class Sites:
    """The `site_sources` and `listing_urls` tables, with the supported layouts."""

    sources: DataFrame
    listing_urls: DataFrame
    layouts: Layouts

    @classmethod
    def of(cls, tables: TableSet, layouts: Layouts = BUILT_IN_LAYOUTS) -> Self:
        return cls(tables["site_sources"], tables["listing_urls"], layouts)

    def only_layouts(self, *names: str) -> Self:
        return replace(self, layouts={name: self.layouts[name] for name in names})

    def only_sources(self, selected_sources: DataFrame) -> Self:
        """Filter the registry to the distinct `source_name`s in the given table."""
        return replace(
            self, sources=semi_join(self.sources, selected_sources, "source_name")
        )

    def enabling(self, source_names: Collection[str]) -> Self:
        """Return a copy with exactly these sources enabled. Unknown names are ignored."""
        return replace(
            self,
            sources=self.sources.withColumn(
                "enabled", F.col("source_name").isin(list(source_names))
            ),
        )

    def declaring(self, site_layouts: DataFrame) -> Self:
        """Override the layout of each `source_name` in the table with its selector `declaration`, if not null.

        Their other columns are derived as for the cards layout. There may be as many declarations as sites.
        """
        joined = lookup_join(
            self.sources,
            site_layouts.select("source_name", "declaration"),
            "source_name",
        )
        sources = joined.withColumn("layout", F.coalesce("declaration", "layout")).drop(
            "declaration"
        )
        return replace(
            self, sources=sources, layouts={**self.layouts, CUSTOM_LAYOUT: CARDS}
        )

    def has_known_layout(self) -> Column:
        is_named = F.col("layout").isin(
            [name for name in self.layouts if name != CUSTOM_LAYOUT]
        )
        return (
            is_named | has_layout(CUSTOM_LAYOUT)
            if CUSTOM_LAYOUT in self.layouts
            else is_named
        )

    def _needs_for_running(self) -> dict[str, Column]:
        """Return the preconditions for running a source, keyed by the state assigned when one is not met."""
        has_name = F.col("university_name").isNotNull()
        return {
            IGNORED: self.has_known_layout(),
            SKIPPED: F.col("enabled"),
            FAILED: has_name,
        }

    def why_left_out(self) -> Column:
        """Return the reason a source is excluded from a run, or null if it is included."""
        return F.coalesce(
            *(
                F.when(~condition, state)
                for state, condition in self._needs_for_running().items()
            )
        )

    def running(self) -> Self:
        """Filter to the active sources, which meet every precondition for a run."""
        return replace(
            self,
            sources=self.sources.where(
                reduce(and_, self._needs_for_running().values())
            ),
        )

    def listings(self, *source_columns: str, per_tag: bool = False) -> DataFrame:
        """Return one row per source and `url` (and `tag`, if `per_tag`), for sources with a known `layout`."""
        urls = self.listing_urls.select(
            "source_name", "url", *(["tag"] if per_tag else [])
        ).distinct()
        sources = self.sources.where(self.has_known_layout()).select(
            "source_name", "layout", *source_columns
        )
        return lookup_join(urls, sources, "source_name", "inner")

    def route(self, captures: DataFrame) -> DataFrame:
        """Add the candidate `layouts` for parsing each capture, without shuffling page bodies.

        URLs are hashed into a fixed number of slots, and captures in an empty slot are dropped here. A hash
        collision only costs an extra parse: the downstream join with `listings` removes false positives.
        """
        slot = F.pmod(F.xxhash64("url"), F.lit(ROUTING_SLOTS))
        listings = lookup_join(
            self.listing_urls,
            self.sources.where(self.has_known_layout()),
            "source_name",
            "inner",
        )
        layout_names = F.collect_set(
            F.when(has_layout(CUSTOM_LAYOUT), CUSTOM_LAYOUT).otherwise(F.col("layout"))
        ).alias("layouts")
        routing_table = F.broadcast(
            listings.groupBy(slot.alias("slot")).agg(layout_names)
        )
        return captures.join(routing_table, slot == F.col("slot")).drop("slot")
