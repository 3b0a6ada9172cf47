"""Tests for HTML parsing and selectors. The malformed markup is synthetic."""

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from courseloom.operators.selectors import (
    Selector,
    find_all,
    parse_for_selectors,
    text_of,
)
from courseloom.plans.pages import extract_elements
from tests.brute_force import parse_element_rows
from tests.support import assert_same_rows, create_df, collect_rows, table


def create_elements_df(spark, pages):
    captures_df = table(
        spark,
        "page_captures",
        ({"capture_id": n, "html": html} for n, html in enumerate(pages)),
    )
    return extract_elements(captures_df)


def assert_field_values(spark, field: str, expected: dict[str, list]) -> None:
    actual = {page: [] for page in expected}
    for row in sorted(
        collect_rows(create_elements_df(spark, expected)), key=lambda row: row["pos"]
    ):
        actual[list(expected)[row["capture_id"]]].append(row[field])
    assert actual == expected


def test_end_tag_closes_nearest_matching_start_tag(spark):
    expected = {
        "<div>a<a>b<h2>c</div>d": ["abc", "bc", "c"],
        "<div>a</a></h2>b</div>": ["ab"],
        "<b><a>a</b>b</a>": ["a"],
        "<div>a<div>b</DIV >c": ["abc", "b"],
        "<a>one<br>two<img src=x>three</a>": ["onetwothree"],
    }
    assert_field_values(spark, "text", expected)


def test_comments_scripts_and_styles_are_ignored(spark):
    expected = {
        "<div>a<!-- <a>x</a></div> -->b</div>": ["ab"],
        "<div>a<SCRIPT type='>'>if (a<b) '</div><!--'</Script >b</div>": ["ab"],
        "<div>a<style><a>x</a></style>b<styled>c</div>": ["abc"],
        "<div>a<!-- never closed <a>x</a>": ["a"],
        "<div>a<script>never closed <a>x</a>": ["a"],
        "<?xml version='1'?><!DOCTYPE html><div>&am<!---->p;</div>": ["&amp;"],
    }
    assert_field_values(spark, "text", expected)


def test_html_entities_are_decoded_once(spark):
    expected = {
        "<a>&lt;a&gt; &amp;lt; &#233;&#x1F600;&nbsp;&hellip; R&D</a>": [
            "<a> &lt; é😀 … R&D"
        ],
        "<a>1 < 2 <3 <#page> > 0</a>": ["1 < 2 <3 <#page> > 0"],
        '<div>cut<a href="/x': ["cut"],
    }
    assert_field_values(spark, "text", expected)


def test_parses_attribute_syntax_variants(spark):
    expected = {
        "<A HREF=/bare/>": ["/bare/"],
        "<a\nhref = 'it\"s'>": ['it"s'],
        '<a title="a > b <!-- href=no" href="<yes>">': ["<yes>"],
        '<a data-href="/no"><a href><a href="">': [None, "", ""],
        '<a href="first" href="second">': ["first"],
        '<a href="?a=1&region=2&amp;b=&#51;">': ["?a=1&region=2&b=3"],
    }
    assert_field_values(spark, "href", expected)


def test_matches_stdlib_parser_on_random_tag_soup(spark):
    tags = ["div", "a", "h2", "article", "p", "li", "B"]
    fragments = [f"<{tag}>" for tag in tags] + [f"</{tag}>" for tag in tags]
    fragments += [
        '<div class="a > b">',
        "<a href='<x>' class=y>",
        "<br>",
        "<!-- <a> -->",
        "<script></div></script>",
    ]
    fragments += ["é", " ", "text", "&amp;", " < ", "\xa0"]
    rng = random.Random(7)
    pages = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    expected = [
        row
        for capture_id, html in enumerate(pages)
        for row in parse_element_rows(capture_id, html)
    ]
    assert_same_rows(create_elements_df(spark, pages), expected)


def extract_texts_by_selector(
    spark, html: str, *selectors: Selector
) -> list[list[str]]:
    parsed_df = parse_for_selectors(
        create_df(spark, [(html,)], "html string"), selectors
    )
    return list(
        parsed_df.select(
            *(F.transform(find_all(selector), text_of) for selector in selectors)
        ).first()
    )


def test_deeply_nested_page_is_fully_parsed(spark):
    html = "<div><b>x" * 50_000 + "</i>" * 50_000 + "<a>last</a>"
    assert extract_texts_by_selector(spark, html, Selector("a")) == [["last"]]


def test_selectors(spark):
    html = """<nav><nav><a class="c++ x" href="/a/degree">1</a></nav><a class="c++x" title="t">2</a></nav>
              <h3 class="C++">3</h3><h2>4</h2><a href="/a\rdegree">5</a><a href="/a\ndegree">6</a>"""
    expected = {
        Selector("a h3", css_class="c++"): ["1"],
        Selector("h2 H3"): ["3", "4"],
        Selector("a", pattern="a.*degree"): ["1", "5"],
        Selector("a", pattern="", attribute="title"): ["2"],
        Selector("a", inside=Selector("nav")): ["1", "2"],
    }
    assert extract_texts_by_selector(spark, html, *expected) == list(expected.values())


def test_parser_peak_memory_is_bounded_for_large_batches(spark, monkeypatch):
    pages_df = create_df(spark, [], "html string")
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda df, func, schema: func)
    texts = [f"{n} " + "x" * (1_500_000 if n == 50 else 400_000) for n in range(100)]
    batch = pa.record_batch({"html": [f"<p>{text}</p>".encode() for text in texts]})
    parse_batches = parse_for_selectors(pages_df, [Selector("p")])

    tracemalloc.start()
    try:
        parsed = pa.Table.from_batches(parse_batches([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert parsed["texts"].to_pylist() == [[text] for text in texts]
    assert peak_bytes < batch.nbytes / 2


def test_page_exceeding_session_arrow_batch_limit_is_fully_parsed(spark, settings):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings({config_key: "64k"})
    assert extract_texts_by_selector(
        spark, f"<a>first</a>{'x' * 200_000}<a>last</a>", Selector("a")
    ) == [["first", "last"]]
    assert spark.conf.get(config_key) == "64k"
