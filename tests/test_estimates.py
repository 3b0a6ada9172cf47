"""Tests that approximate and ML queries stay within their error bounds."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courseloom.plans import learning as models
from courseloom.plans.themes import find_unclassified_themes
from courseloom.queries import learning, matching, monitoring, reports
from courseloom.queries.learning import HELD_OUT_FROM
from tests.awkward_tables import (
    MODULES,
    make_capture,
    make_course,
    make_listing,
    make_source,
)
from tests.brute_force import BruteForce, clean, group_rows, is_good
from tests.support import (
    parse_utc,
    create_df,
    collect_as_dict,
    read_rows,
    collect_rows,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    courses = read_rows(data_dir, "degree_courses")
    groups = {
        (False, area): rows for area, rows in group_rows(courses, "course_area").items()
    } | {(True, None): courses}
    actual = reports.approx_catalogue_cardinality(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for is_total, area, _, *estimates in actual:
        rows = groups[is_total, area]
        names = {clean(row["degree_course_name"]).upper() for row in rows} - {""}
        links = {row["website_course"] for row in rows} - {"", None}
        universities = {row["university_id"] for row in rows} - {None}
        assert estimates == pytest.approx(
            [len(names), len(links), len(universities)], rel=0.05
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    captures = {
        row["capture_id"]: row for row in read_rows(data_dir, "page_captures")
    }.values()
    groups = {}
    for mode, rows in group_rows(captures, "fetch_mode").items():
        groups[mode, "elapsed_ms"] = sorted(
            row["elapsed_ms"] for row in rows if row["elapsed_ms"] is not None
        )
        groups[mode, "html_length"] = sorted(
            len(row["html"]) for row in rows if is_good(row)
        )
    actual = monitoring.approx_fetch_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(filter(groups.get, groups))
    for mode, measure, count, *estimates, max_value in actual:
        values = groups[mode, measure]
        assert (count, max_value) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_nearest_course_name_has_high_recall(spark, data_dir):
    counts = Counter(
        clean(row["degree_course_name"]).upper()
        for row in read_rows(data_dir, "degree_courses")
    )
    trigrams = {
        name: set(zip(name, name[1:], name[2:])) for name in counts if len(name) >= 3
    }

    def jaccard_similarity(left: str, right: str) -> float:
        intersection_size = len(trigrams[left] & trigrams[right])
        return intersection_size / (
            len(trigrams[left]) + len(trigrams[right]) - intersection_size
        )

    actual = sorted(matching.nearest_course_name(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (name, counts[name]) for name in sorted(trigrams)
    ]
    within_tolerance = []
    # Each check compares one name against all others, so sample about 500 evenly spaced names.
    for name, _, neighbour, score in actual[:: len(actual) // 500 + 1]:
        best_score = max(
            jaccard_similarity(name, other) for other in trigrams if other != name
        )
        assert (
            (neighbour, score) == (None, None)
            or neighbour != name
            and score == jaccard_similarity(name, neighbour) >= 0.7
        )
        if best_score >= 0.7:
            within_tolerance.append((score or 0) >= best_score - 0.05)
    assert sum(within_tolerance) >= 0.97 * len(within_tolerance)


@pytest.mark.parametrize(
    ("predict", "truth", "least_accuracy"),
    [
        (models.predict_areas, "course_area", 0.7),
        (models.predict_languages, "degree_course_language", 0.9),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_dir, predict, truth, least_accuracy
):
    courses = read_rows(sample_dir, "degree_courses")
    result = predict(table(spark, "degree_courses", courses), HELD_OUT_FROM)
    predictions = {row[0]: row[2] for row in result.rows.collect()}
    assert len(predictions) == len(courses) and None not in predictions.values()
    held_out = [
        row
        for row in courses
        if row["last_updated"] >= HELD_OUT_FROM and row[truth] not in (None, "Other")
    ]
    accuracy = statistics.mean(
        predictions[row["degree_course_code"]] == row[truth] for row in held_out
    )
    assert result.held_out_score == pytest.approx(accuracy)
    assert accuracy >= least_accuracy


def test_area_model_reports_higher_accuracy_on_larger_dataset(spark, data_root, store):
    learning.learn_course_area(spark, str(data_root / "sf0.1"), report_to=store)
    assert (
        collect_as_dict(
            store.current()[models.MODEL_SCORES], "measure", "held_out_score"
        )["accuracy of course areas"]
        >= 0.8
    )


def test_held_out_labels_do_not_leak_and_unseen_names_get_majority_class(
    spark, tmp_path
):
    courses = [
        *(make_course(f"law {n}", "Maritime Law", course_area="Law") for n in range(2)),
        make_course("music", "Music", course_area="Arts"),
        *(
            make_course(
                f"held {n}",
                " muSIC",
                course_area="Secret",
                last_updated=parse_utc("2024-11-01"),
            )
            for n in range(5)
        ),
        *(
            make_course(f"undecided {n}", "Music", course_area="Other")
            for n in range(5)
        ),
        make_course("unseen", "Zoology"),
        make_course("empty", ""),
    ]
    data_dir = write_tables(tmp_path, degree_courses=courses)
    rows_by_code = {
        row.degree_course_code: row
        for row in learning.learn_course_area(spark, data_dir).collect()
    }
    predicted = {
        code: rows_by_code[code].predicted_area
        for code in ("held 0", "undecided 0", "unseen", "empty")
    }
    assert predicted == {
        "held 0": "Arts",
        "undecided 0": "Arts",
        "unseen": "Law",
        "empty": "Law",
    }
    assert all(0 < row.confidence <= 1 for row in rows_by_code.values())


def test_predictions_are_null_without_training_data(spark, awkward_dir):
    predicted = collect_as_dict(
        learning.learn_course_language(spark, awkward_dir),
        "degree_course_code",
        "predicted_language",
    )
    assert predicted == {
        row["degree_course_code"]: None
        for row in read_rows(awkward_dir, "degree_courses")
    }
    hours = models.predict_hours(
        table(spark, "learning_modules", MODULES), held_out=F.lit(True)
    )
    assert set(
        collect_as_dict(hours.rows, "learning_code", "predicted_hours").values()
    ) == {None}


def test_held_out_hours_mae_is_at_most_half_of_median_baseline(spark, sample_dir):
    usable_rows = [
        row
        for row in learning.impute_module_hours(spark, sample_dir).collect()
        if row.usable
    ]
    median = statistics.median(
        row.filled_hours for row in usable_rows if not row.held_out
    )
    mae = statistics.mean(
        abs(row.predicted_hours - row.filled_hours)
        for row in usable_rows
        if row.held_out
    )
    assert (
        mae
        <= statistics.mean(
            abs(median - row.filled_hours) for row in usable_rows if row.held_out
        )
        / 2
    )


def test_hours_imputation_falls_back_to_coarser_groups(spark, awkward_dir):
    imputed_df = learning.impute_module_hours(spark, awkward_dir)
    # The training rows are 48 hours for 6 credits in sector LAW/01, and 30 hours for 3 credits with no sector.
    expected = {
        "M2": 48,
        "M10": 48,
        "M3": 30,
        "M4": (48 + 30) / 2,
        "M5": 9 * (8 + 10) / 2,
        "M6": 30,
        "M7": 12 * 8,
    }
    assert collect_as_dict(imputed_df, "learning_code", "predicted_hours") == expected
    assert collect_as_dict(imputed_df, "learning_code", "filled_hours") == expected | {
        "M7": 1000
    }


def test_themes_cluster_courses_by_subject(spark, sample_dir, tmp_path):
    courses = read_rows(sample_dir, "degree_courses")
    held_out = (row for row in courses if row["last_updated"] >= HELD_OUT_FROM)
    true_areas = {row["degree_course_code"]: row.pop("course_area") for row in held_out}
    actual = collect_rows(
        learning.group_unclassified_courses(
            spark, write_tables(tmp_path, degree_courses=courses)
        )
    )

    themed_rows = [row for row in actual if row["theme"]]
    assert len(themed_rows) >= 0.85 * len(actual)
    assert all(row["theme"] in row["typical_words"] for row in themed_rows)
    assert {row["theme"]: row["theme_courses"] for row in themed_rows} == Counter(
        row["theme"] for row in themed_rows
    )
    assert not {"MASTER", "BACHELOR", "LAUREA", "LICENCE", "TRACK"} & {
        row["theme"] for row in themed_rows
    }
    labelled_rows = [
        row
        for row in themed_rows
        if true_areas.get(row["degree_course_code"]) not in (None, "Other")
    ]
    assert (
        statistics.mean(
            row["suggested_area"] == true_areas[row["degree_course_code"]]
            for row in labelled_rows
        )
        >= 0.75
    )


def test_spelling_variants_of_rare_subject_form_one_theme_in_large_catalogue(spark):
    spellings = ["Metrology"] * 5 + [
        "Metrologia",
        "Metrología",
        "Métrologie",
        "Metrolgoy",
    ]
    unclassified_df = create_df(
        spark,
        [(str(n), name, None) for n, name in enumerate(spellings)],
        "code string, n string, a string",
    )
    classified_df = spark.range(100, 100_000).selectExpr(
        "string(id)", "'Maritime Law'", "'Law'"
    )
    themes_df = find_unclassified_themes(
        unclassified_df.union(classified_df).toDF(
            "degree_course_code", "degree_course_name", "course_area"
        )
    )
    assert (
        themes_df.select("theme", "theme_courses").collect() == [("METROLOGY", 9)] * 9
    )


def test_infers_selectors_for_unseen_markup(spark, tmp_path):
    names = ["Marine Biology", "Applied Statistics", "Medieval History"]
    menu = "".join(
        f'<li class="entry"><a href="/">{entry}</a></li>'
        for entry in ("Home", "News", "Fees", "Contact")
    )
    pages = {
        "tiles": "".join(
            f'<section class="tile"><b>{name}</b><a href="/x">More</a></section>'
            for name in names
        ),
        "bare": "".join(
            f'<p><a href="/offer/{n}">{name}</a></p>' for n, name in enumerate(names)
        ),
        "broken": "".join(
            f'<section class="tile"><h3>{"<wbr>".join(name)}</h3><a>Go</a></section>'
            for name in names
        ),
        "classless": f"<ul>{''.join(f'<li><h3>{name}</h3><a>More</a></li>' for name in names)}</ul>",
        "blank": "<p>Loading</p>",
    }
    data_dir = write_tables(
        tmp_path,
        site_sources=[make_source(site, "unknown") for site in pages],
        listing_urls=[make_listing(site, site) for site in pages],
        page_captures=[
            make_capture(
                n, site, "2025-01-01", f'{menu}<main class="all">{html}</main>'
            )
            for n, (site, html) in enumerate(pages.items())
        ],
        degree_courses=[
            make_course(name, f"MSc {name}", "ELSEWHERE") for name in names
        ],
    )
    assert {
        row[0]: row[2:7]
        for row in learning.learn_item_selectors(spark, data_dir).collect()
    } == {
        "tiles": ("section.tile", "b", "a", 3, 3),
        "bare": ('a[href*="offer"]', ":scope", ":scope", 3, 3),
        "broken": ("section.tile", "h3", "a", 3, 3),
        "classless": ("ul li", "h3", "a", 3, 3),
        "blank": (None, None, None, 0, 0),
    }


def test_inferred_selectors_match_most_known_layouts(spark, sample_dir):
    known_selectors = {
        "links": ("div.course-item", 'a[href*="degree"]'),
        "cards": ("div.programme-item", "article.course"),
        "rows": ("tr.offer",),
    }
    actual = [
        row
        for row in learning.learn_item_selectors(spark, sample_dir).collect()
        if row.layout in known_selectors
    ]
    inferred = [row for row in actual if row.item_selector]
    assert len(inferred) >= 0.75 * len(actual)
    assert (
        statistics.mean(
            row.item_selector in known_selectors[row.layout] for row in inferred
        )
        >= 0.9
    )


def test_inferred_layouts_meet_precision_and_recall_thresholds(
    spark, sample_dir, store
):
    listing_visits = group_rows(
        BruteForce(sample_dir)._visits(["links", "cards", "rows"]), "source_name", "url"
    ).values()
    stored_courses = read_rows(sample_dir, "degree_courses")
    stored_courses = {
        (row["university_id"], clean(row["degree_course_name"]).upper())
        for row in stored_courses
    }
    expected = {
        (
            row["source_name"],
            name,
            row["website_course"],
            (row["university_id"], name.upper()) in stored_courses,
        )
        for visits in listing_visits
        for row in visits[-1]["courses"]
        if (name := row["degree_course_name"])
    }
    eval_sources = {
        name
        for name, count in Counter(row[0] for row in expected if row[3]).items()
        if count >= 5
    }
    actual = {
        row
        for row in learning.learnt_layout_courses(spark, sample_dir, store).collect()
        if row[0] in eval_sources
    }

    assert len(actual & expected) >= 0.9 * len(actual)
    for is_known in (True, False):
        assert (
            statistics.mean(
                row in actual
                for row in expected
                if row[0] in eval_sources and row[3] == is_known
            )
            >= 0.95
        )
    report_counts = (
        store.current()[name].count()
        for name in ("site_layouts", "sources_without_layout")
    )
    assert sum(report_counts) == len(read_rows(sample_dir, "site_sources"))


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_course_area,
        learning.impute_module_hours,
        learning.group_unclassified_courses,
        learning.learn_item_selectors,
        learning.learnt_layout_courses,
    ],
)
def test_ml_queries_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
