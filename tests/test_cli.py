"""Tests for the CLI and its configuration file."""

import json
import shutil

import pytest

from courseloom.cli import main
from courseloom.config import Config
from courseloom.plans.layouts import TABLE_ROWS, parse_layout
from courseloom.plans.refresh import SOURCE_STATUS
from courseloom.plans.statistics import catalogue_statistics
from courseloom.queries.registry import QUERIES
from courseloom.queries.runs import EXTRA_LAYOUTS_PATH
from courseloom.schemas import COURSES
from tests.awkward_tables import make_course
from tests.support import assert_same_rows, collect_as_dict, read_rows, table


@pytest.fixture
def call(store, awkward_dir, tmp_path):
    def run_cli(*args: str, **config_overrides) -> None:
        config = {
            "database": store.root,
            "export_path": f"{tmp_path}/exports",
            "universities": ["dogwood", "nobody"],
        }
        (tmp_path / "config.json").write_text(json.dumps(config | config_overrides))
        main(
            [
                *args,
                "--data",
                awkward_dir,
                "--config",
                f"{tmp_path}/config.json",
                "--time",
                "2026-01-05T06:30",
            ]
        )

    return run_cli


def get_saved_course_names(store) -> set[str]:
    return {row.degree_course_name for row in store.current()[COURSES.name].collect()}


def test_run_with_custom_layouts_saves_courses_and_writes_full_report(
    call, store, spark, tmp_path
):
    layouts = json.loads(EXTRA_LAYOUTS_PATH.read_text())["layouts"]
    call(
        "run",
        "--rows",
        "1",
        "--output",
        f"{tmp_path}/report",
        universities=["cedar", "fir"],
        layouts=layouts,
    )
    assert get_saved_course_names(store) == {
        "MA Governmentx",
        'MSc "Économie" {A}',
        "BSc Data",
        "No link",
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), catalogue_statistics(store.current())
    )


def test_run_uses_inferred_layout(call, store, spark, tmp_path):
    store.commit(
        store.open(),
        {
            COURSES.name: table(
                spark, COURSES.name, [make_course("C", "ma governmentx")]
            )
        },
    )
    call("learn-layouts", "--output", f"{tmp_path}/learnt")
    call("run", universities=["cedar", "dogwood"], site_layouts=f"{tmp_path}/learnt")
    assert get_saved_course_names(store) == {
        "ma governmentx",
        "MA Governmentx",
        "Disabled source",
    }
    layout_json = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/learnt"), "source_name", "declaration"
    )["cedar"]
    assert parse_layout(json.loads(layout_json)) == TABLE_ROWS


def test_capture_stream_processes_only_configured_sources(
    call, store, awkward_dir, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/page_captures.parquet", tmp_path / "inbox")
    call("stream", "captures", f"{tmp_path}/inbox")
    assert get_saved_course_names(store) == {"Disabled source"}


def test_all_selects_configured_sources_including_disabled(
    call, store, tmp_path, capsys
):
    call("run", "--universities", "ash", "all", "--export", "csv")
    states = collect_as_dict(store.current()[SOURCE_STATUS], "source_name", "state")
    assert (states["dogwood"], states["ash"]) == ("saved", "skipped")
    assert (tmp_path / "exports/csv/20260105_063000/courses").is_dir()
    assert "University of Dogwood" in capsys.readouterr().out


def test_stats_only_run_does_not_modify_store(call, store, capsys):
    call("load")
    snapshot = store.current()
    call("run", "--stats")
    assert store.current() == snapshot
    assert capsys.readouterr().out.count("Statistics") == 1


def test_restores_cleaned_store_from_backup(call, store, awkward_dir):
    call("load")
    call("run", "--clean", "--no-ingest")
    assert store.current()[COURSES.name].isEmpty()
    with pytest.raises(SystemExit, match="backup_20260105_063000"):
        call("restore", "yesterday")
    call("restore", "backup_20260105_063000")
    assert_same_rows(
        store.current()[COURSES.name], read_rows(awkward_dir, COURSES.name)
    )


def test_query_writes_parquet_output(call, spark, tmp_path):
    call("query", "classify_area_general", "--output", str(tmp_path / "areas"))
    assert (
        collect_as_dict(
            spark.read.parquet(str(tmp_path / "areas")), COURSES.key, "area"
        )["C1"]
        == "Medicine"
    )


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    output = capsys.readouterr().out
    assert all(
        name in output and query.__doc__.splitlines()[0] in output
        for name, query in QUERIES.items()
    )


def test_missing_config_uses_defaults(tmp_path):
    assert Config.load(str(tmp_path / "absent.json")) == Config(universities=None)


def test_config_without_sources_defaults_to_empty_list(tmp_path):
    (tmp_path / "config.json").write_text('{"timeout": 30}')
    assert Config.load(str(tmp_path / "config.json")) == Config(universities=[])


@pytest.mark.parametrize("text", ['{"database": ', "[]"])
def test_exits_on_malformed_config(tmp_path, text):
    (tmp_path / "config.json").write_text(text)
    with pytest.raises(SystemExit, match="config.json"):
        main(["run", "--config", str(tmp_path / "config.json")])


@pytest.mark.parametrize(
    "layouts",
    [
        [],
        {"cards": {"items": {"tags": "li"}}},
        {"new": {}},
        {"new": {"items": "li"}},
        {"new": {"items": {"css_class": "offer"}}},
        {"new": {"items": {"tags": "li", "colour": "red"}}},
        {"new": {"items": {"tags": "a", "pattern": "("}}},
        {"new": {"feed": {"variable": 1}}},
        {"new": {"feed": {}, "like": "tiles"}},
    ],
)
def test_rejects_malformed_layout_before_writing(call, store, layouts):
    with pytest.raises((SystemExit, ValueError)):
        call("run", "--clean", layouts=layouts)
    assert store.current().version == -1
