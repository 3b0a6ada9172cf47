"""Run a layout's custom Python hooks, capturing their exceptions so they cannot fail the run."""

import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from courseloom.functions.text import clean_text
from courseloom.functions.urls import is_unresolvable

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entries parsed from a page. An entry with a `reason` yields no course; `item_no` 0 refers to the whole page.
PARSED_ITEMS_SCHEMA = "array<struct<item_no int, name string, href string, reason string, item_text string>>"

# Prefixes for rejection reasons that contain an exception message.
PAGE_ERROR = "page_error: "
ITEM_ERROR = "item_error: "
BAD_HREF = "bad_href"

# An item's cleaned "name" and raw "href". Missing values are None.
Item = dict[str, str | None]


@dataclass(frozen=True)
class ItemBuilder:
    """Site-specific hooks for logic that selectors cannot express.

    check_page   validates all items of each successful capture; if it raises, the capture's sources fail
    build_item   transforms a valid item before it is saved; if it raises, only that item is rejected
    """

    check_page: Callable[[list[Item]], object] | None = None
    build_item: Callable[[Item], Item] | None = None

    def apply(self, entries: list[dict]) -> list[dict]:
        try:
            if self.check_page:
                self.check_page(list(map(_as_item, entries)))
        except Exception as error:
            return [{"item_no": 0, "reason": PAGE_ERROR + format_error(error)}]
        return [
            self._build(entry) if self.build_item and not entry["reason"] else entry
            for entry in entries
        ]

    def _build(self, entry: dict) -> dict:
        try:
            item = _as_item(self.build_item(_as_item(entry)))
            if not (
                isinstance(item["name"], str) and isinstance(item["href"], str | None)
            ):
                raise TypeError(f"{item} is no item")
            return entry | item
        except Exception as error:
            return entry | {"reason": ITEM_ERROR + format_error(error)}


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def apply_builders(
    builders: Mapping[str, ItemBuilder], layout: Column, entries: Column
) -> Column:
    """Apply `builders`, keyed by layout name, to a `PARSED_ITEMS_SCHEMA` column.

    Returns null if `entries` is null or the layout has no builder.
    """

    @F.arrow_udf(PARSED_ITEMS_SCHEMA)
    def build(layouts: pa.Array, pages: pa.Array) -> pa.Array:
        rows = zip(layouts.to_pylist(), pages.to_pylist())
        return pa.array(
            [
                None if page is None else builders[name].apply(page)
                for name, page in rows
            ],
            pages.type,
        )

    def clean_name(entry: Column) -> Column:
        return entry.withField(
            "name", F.when(entry["name"].isNotNull(), clean_text(entry["name"]))
        )

    def validate_href(entry: Column) -> Column:
        return entry.withField(
            "reason",
            F.coalesce(
                entry["reason"], F.when(is_unresolvable(entry["href"]), BAD_HREF)
            ),
        )

    udf_input = F.when(layout.isin(list(builders)), F.transform(entries, clean_name))
    return F.transform(
        build(layout, udf_input.cast(PARSED_ITEMS_SCHEMA)), validate_href
    )


def _as_item(entry: dict) -> Item:
    return {"name": entry["name"], "href": entry["href"]}
