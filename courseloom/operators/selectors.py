"""Selectors for finding elements in parsed pages.

These are array expressions over the `elements` and `texts` columns from `parse_pages`. Each page is
searched within its own row, so no selector needs a join, window or shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.functions.text import WHITE_SPACE, clean_text
from courseloom.operators.markup import attribute_field, parse_pages


@dataclass(frozen=True)
class Selector:
    """Matches elements that have one of the space-separated `tags` and meet all other given conditions.

    `css_class` must equal one of the element's class names (case-sensitive). `pattern` must match
    somewhere in the value of `attribute`. `inside` must match an ancestor.
    """

    tags: str
    css_class: str | None = None
    pattern: str | None = None
    attribute: str = "href"
    inside: "Selector | None" = None

    @property
    def tag_names(self) -> list[str]:
        return self.tags.lower().split()

    def chain(self) -> Iterator["Selector"]:
        yield self
        if self.inside:
            yield from self.inside.chain()

    def accepts(self, element: Column) -> Column:
        """Return whether the element matches, ignoring the `inside` condition."""
        condition = element["tag"].isin(self.tag_names)
        if self.css_class:
            class_regex = (
                rf"(?<![^{WHITE_SPACE}])\Q{self.css_class}\E(?![^{WHITE_SPACE}])"
            )
            classes = get_attribute(element, "class")
            # Cheap string comparisons short-circuit the much slower regex for nearly every element.
            condition &= classes.contains(self.css_class) & (
                (classes == self.css_class) | classes.rlike(class_regex)
            )
        if self.pattern is not None:
            # With (?d) (UNIX_LINES), the dot matches everything except a line feed.
            condition &= get_attribute(element, self.attribute).rlike(
                f"(?d){self.pattern}"
            )
        return condition


LINK = Selector("a")

# The selector fields that can be stored in a struct column.
SELECTOR_SCHEMA = "struct<tags string, css_class string, pattern string, inside struct<tags string, css_class string>>"


def validate_patterns(spark: SparkSession, selectors: Iterable[Selector]) -> None:
    """Raise ValueError if any pattern is invalid in the Java regex dialect that Spark uses."""
    for pattern in {
        step.pattern for selector in selectors for step in selector.chain()
    } - {None}:
        try:
            spark._jvm.java.util.regex.Pattern.compile(pattern)
        except IllegalArgumentException as error:
            raise ValueError(f"{pattern!r} is no regular expression") from error


def parse_for_selectors(pages: DataFrame, selectors: Iterable[Selector]) -> DataFrame:
    """Parse pages, keeping only the tags and attributes the selectors reference, plus `href`."""
    steps = [step for selector in selectors for step in selector.chain()]
    attributes = (
        {"href"}
        | {step.attribute.lower() for step in steps}
        | {"class" for step in steps if step.css_class}
    )
    return parse_pages(
        pages, {tag for step in steps for tag in step.tag_names}, sorted(attributes)
    )


def descendants(element: Column) -> Column:
    return F.slice("elements", element["pos"] + 1, element["end_pos"] - element["pos"])


def find_all(selector: Selector, within: Column | None = None) -> Column:
    """Return the distinct matches in the page, or inside the element `within`, in document order."""
    if selector.inside is None:
        return F.filter(
            "elements" if within is None else descendants(within), selector.accepts
        )
    return _find_inside(find_all(selector.inside, within), selector.accepts)


def _find_inside(scopes: Column, predicate: Callable[[Column], Column]) -> Column:
    positions_by_scope = F.transform(
        scopes, lambda scope: F.filter(descendants(scope), predicate)["pos"]
    )
    return F.transform(
        F.array_distinct(F.flatten(positions_by_scope)),
        lambda pos: F.element_at("elements", pos),
    )


def find_all_dynamic(selector: Column, within: Column | None = None) -> Column:
    """Like `find_all`, but with a per-row selector of type `SELECTOR_SCHEMA`. A null selector matches nothing."""

    def matches_tag_and_class(spec: Column, element: Column) -> Column:
        has_tag = F.array_contains(F.split(F.lower(spec["tags"]), " "), element["tag"])
        return has_tag & (
            spec["css_class"].isNull()
            | F.array_contains(get_classes(element), spec["css_class"])
        )

    def matches(element: Column) -> Column:
        pattern = selector["pattern"]
        return matches_tag_and_class(selector, element) & (
            pattern.isNull() | F.regexp_like(get_attribute(element, "href"), pattern)
        )

    elements = F.col("elements") if within is None else descendants(within)
    ancestor_selector = selector["inside"]
    scopes = F.filter(
        elements, lambda element: matches_tag_and_class(ancestor_selector, element)
    )
    return F.when(ancestor_selector.isNull(), F.filter(elements, matches)).otherwise(
        _find_inside(scopes, matches)
    )


def find_first(selector: Selector, within: Column | None = None) -> Column:
    """Return the first match in document order, or null."""
    return F.get(find_all(selector, within), 0)


def find_self_or_first(selector: Selector, element: Column) -> Column:
    """Return the element if it matches, otherwise its first matching descendant, or null."""
    return F.when(selector.accepts(element), element).otherwise(
        find_first(selector, element)
    )


def get_attribute(element: Column, attribute: str) -> Column:
    return element[attribute_field(attribute.lower())]


def get_classes(element: Column) -> Column:
    """Return an element's class names, or null if it has no class attribute."""
    return F.regexp_extract_all(
        get_attribute(element, "class"), F.lit(f"[^{WHITE_SPACE}]+"), 0
    )


def href_of(link: Column) -> Column:
    """Return a link's raw href, an empty string if it has none, or null if the link is null."""
    return F.when(link.isNotNull(), F.coalesce(get_attribute(link, "href"), F.lit("")))


def get_raw_text(element: Column) -> Column:
    """Return all text inside an element, or null if the element is null."""
    return F.array_join(
        F.slice("texts", element["first_text"], element["text_count"]), ""
    )


def text_of(element: Column) -> Column:
    """Return the cleaned text inside an element, or null if the element is null."""
    return F.when(element.isNotNull(), clean_text(get_raw_text(element)))
