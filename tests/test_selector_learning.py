"""Tests for shuffling and partitioning in selector learning, using synthetic sites and markup."""

import pytest

from courseloom.plans import selector_learning
from courseloom.queries import learning
from tests.awkward_tables import make_capture, make_course, make_listing, make_source
from tests.support import find_exchanges_with_column, collect_as_dict, write_tables


@pytest.fixture
def oak_dir(tmp_path) -> str:
    """Write tables for a site with eight pages of one tile each. Two of the tiles are not courses."""
    names = [
        "Law",
        "Art",
        "Art Law",
        "Law Art",
        "Music",
        "Music Law",
        "Sign in",
        "Cookies",
    ]
    urls = [
        f"https://oak.example/list/{page_number}" for page_number in range(len(names))
    ]
    tile_template = '<nav><a href="/">Home</a></nav><div class="tile"><i></i><h{0}>{1}</h{0}><a href="/go">More</a></div>'
    return write_tables(
        tmp_path,
        site_sources=[make_source("oak", "unknown")],
        listing_urls=[make_listing("oak", url) for url in urls],
        page_captures=[
            make_capture(
                n, url, "2025-01-01", tile_template.format(2 + n % 2, names[n])
            )
            for n, url in enumerate(urls)
        ],
        degree_courses=[
            make_course(name, name, "UOAK") for name in ("Law", "Art", "Music")
        ],
    )


def test_does_not_shuffle_candidate_items_or_word_name_pairs(
    spark, oak_dir, as_if_large, written_plans
):
    known_by_name = collect_as_dict(
        learning.learnt_layout_courses(spark, oak_dir), "degree_course_name", "known"
    )
    assert len(known_by_name) == 8 and set(
        filter(known_by_name.get, known_by_name)
    ) == {"Law", "Art", "Music"}
    assert not find_exchanges_with_column("item", *written_plans)
    assert not set(find_exchanges_with_column("word", *written_plans)) & set(
        find_exchanges_with_column("name", *written_plans)
    )


@pytest.mark.parametrize("pages_per_task", [1, 100])
def test_site_scores_are_aggregated_across_tasks(
    spark, oak_dir, monkeypatch, pages_per_task
):
    monkeypatch.setattr(selector_learning, "PAGES_PER_TASK", pages_per_task)
    (proposal,) = learning.learn_item_selectors(spark, oak_dir).collect()
    assert proposal[2:7] == ("div.tile", "h2, h3", "a", 8, 6)
