"""Site layouts describe how a family of sites lists its courses. Define a new `Layout` to support a new site type."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

from courseloom.functions.courses import (
    GENERAL_AREAS,
    SOCIAL_AREAS,
    AreaKeywords,
    level_from_name,
    level_from_tag,
)
from courseloom.operators.feeds import Feed
from courseloom.operators.selectors import Selector
from courseloom.plans.builders import ItemBuilder

HEADING = Selector("h2 h3 h4")

# Matches course page URLs on sites that list their courses as plain links.
COURSE_LINK_PATTERN = "/en/study/.*degree"

# Reserved name for all sources whose `layout` holds an inline JSON declaration instead of a layout name.
CUSTOM_LAYOUT = "own"


@dataclass(frozen=True, kw_only=True)
class Layout:
    """Rules for locating the courses on a page and deriving their fields.

    Attributes:
        items: Selector that matches one element per course.
        fallback: Selector used on pages where `items` matches nothing.
        heading: Selector for the course name within an item. If None, the name comes from the item's link.
        feed: Course data embedded in the page's scripts, used instead of the three selectors.
        builder: Python hook that validates or corrects the extracted items.
        level: Derives `level` and `years` from the course name and the listing tag.
        areas: Keywords that determine the subject area.
        prefix_length: Length of the name prefix used in the course code.
    """

    items: Selector | None = None
    fallback: Selector | None = None
    heading: Selector | None = None
    feed: Feed | None = None
    builder: ItemBuilder | None = None
    level: Callable[[Column, Column], Column]
    areas: AreaKeywords
    prefix_length: int

    def __post_init__(self):
        if bool(self.items) == bool(self.feed):
            raise ValueError("a layout needs either items or a feed")

    @property
    def selectors(self) -> list[Selector]:
        return [
            selector
            for selector in (self.items, self.fallback, self.heading)
            if selector
        ]


# Layouts keyed by the name used in `site_sources.layout`.
Layouts = Mapping[str, Layout]

LINKS = Layout(
    items=Selector("div", css_class="course-item"),
    fallback=Selector("a", pattern=COURSE_LINK_PATTERN),
    level=lambda name, tag: level_from_tag(tag),
    areas=GENERAL_AREAS,
    prefix_length=3,
)

CARDS = Layout(
    items=Selector("div", css_class="programme-item"),
    fallback=Selector("article", css_class="course"),
    heading=HEADING,
    level=lambda name, tag: level_from_name(name),
    areas=SOCIAL_AREAS,
    prefix_length=4,
)

BUILT_IN_LAYOUTS: Layouts = MappingProxyType({"links": LINKS, "cards": CARDS})

# Layouts not registered by default: one table row per course, and courses embedded as JSON in a script.
TABLE_ROWS = replace(
    CARDS,
    items=Selector("tr", css_class="offer"),
    fallback=None,
    heading=Selector("td"),
)
SCRIPT_FEED = replace(CARDS, items=None, fallback=None, heading=None, feed=Feed())


def register(name: str, layout: Layout, layouts: Layouts = BUILT_IN_LAYOUTS) -> Layouts:
    """Return a new registry with the layout added. The input registry is not modified."""
    if name in layouts or name == CUSTOM_LAYOUT:
        raise ValueError(f"a layout named {name!r} is already registered")
    return {**layouts, name: layout}


def parse_layout(declaration: object) -> Layout:
    """Build a `Layout` from a JSON object, raising ValueError if it is malformed.

    `items`, `fallback` and `heading` take `Selector` fields, and `feed` takes `Feed` fields. The remaining
    settings are inherited from the built-in layout named by `like`, which defaults to `cards`.
    """
    types_by_key = {
        "items": Selector,
        "fallback": Selector,
        "heading": Selector,
        "feed": Feed,
    }
    if not isinstance(declaration, dict) or declaration.keys() - {
        *types_by_key,
        "like",
    }:
        raise ValueError(
            f"a layout is an object with some of the keys {', '.join(types_by_key)} and like"
        )
    if (base_name := declaration.get("like", "cards")) not in list(BUILT_IN_LAYOUTS):
        raise ValueError(f"{base_name!r} is no built-in layout")
    overrides = {
        key: _parse_declaration(target_type, declaration.get(key))
        for key, target_type in types_by_key.items()
    }
    return replace(BUILT_IN_LAYOUTS[base_name], **overrides)


def _parse_declaration(target_type: type, fields: object) -> Selector | Feed | None:
    if fields is None:
        return None
    texts = (
        [value for name, value in fields.items() if name != "inside"]
        if isinstance(fields, dict)
        else [None]
    )
    if not all(isinstance(text, str) and text.strip() for text in texts):
        raise ValueError(f"{fields!r} must be an object of non-empty strings")
    try:
        return target_type(
            **{
                name: (
                    _parse_declaration(target_type, value)
                    if name == "inside"
                    else value
                )
                for name, value in fields.items()
            }
        )
    except TypeError as error:
        raise ValueError(f"{fields!r} lacks a field or has an unknown one") from error


def has_layout(name: str) -> Column:
    return (
        F.col("layout").startswith("{")
        if name == CUSTOM_LAYOUT
        else F.col("layout") == name
    )


def by_layout(layouts: Layouts, build_expr: Callable[[Layout], Column]) -> Column:
    """Build a CASE expression that dispatches on each row's `layout` column."""
    case_expr = F.when(F.lit(False), None)
    for name, layout in layouts.items():
        case_expr = case_expr.when(has_layout(name), build_expr(layout))
    return case_expr
