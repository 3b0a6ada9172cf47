"""Tests for the on-disk export formats and restoring from them. Corruption is simulated."""

import csv
import io
import json
import shutil
from dataclasses import replace
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from courseloom.plans.archives import restore
from courseloom.schemas import CATALOGUE, COURSES, UNIVERSITIES
from courseloom.sources.exports import (
    InvalidExportError,
    export_catalogue,
    find_exports,
)
from courseloom.sources.tables import Tables
from tests.support import assert_same_rows, parse_utc, read_rows, write_tables

EXPORT_TIME = parse_utc("2026-01-05 06:30:00")


@pytest.fixture(scope="module")
def exports(spark, awkward_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("exports") / "new")
    written_exports = export_catalogue(
        spark, Tables(spark, awkward_dir), root, "all", EXPORT_TIME
    )
    return {export.format.name: export for export in written_exports}


def read_part_files(export, dataset: str) -> list[str]:
    return [
        file.read_bytes().decode()
        for file in sorted(Path(export.path(dataset)).glob("part-*"))
    ]


def get_expected_export_rows(data_dir: str, table_name: str) -> list[dict]:
    def format_value(value):
        return f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value

    return [
        {column: format_value(value) for column, value in row.items()}
        for row in read_rows(data_dir, table_name)
    ]


@pytest.mark.parametrize("table", CATALOGUE, ids=lambda table: table.name)
def test_json_preserves_nulls_types_order_and_unicode(exports, awkward_dir, table):
    rows = get_expected_export_rows(awkward_dir, table.name)
    expected_lines = (
        json.dumps(row, ensure_ascii=False, separators=(",", ":")) for row in rows
    )
    actual = "".join(read_part_files(exports["json"], table.export_name))
    assert actual.replace("\\u001C", "\\u001c") == "".join(
        f"{line}\n" for line in expected_lines
    )


@pytest.mark.parametrize("table", [UNIVERSITIES, COURSES], ids=lambda table: table.name)
def test_csv_uses_minimal_quoting(exports, awkward_dir, table):
    def format_csv_line(values) -> str:
        csv.writer(buffer := io.StringIO()).writerow(values)
        return buffer.getvalue().removesuffix("\r\n") + "\n"

    records = [
        table.columns,
        *(row.values() for row in get_expected_export_rows(awkward_dir, table.name)),
    ]
    assert read_part_files(exports["csv"], table.export_name) == [
        "".join(map(format_csv_line, records))
    ]


@pytest.mark.parametrize("choice", ["json", "csv"])
def test_arbitrary_text_round_trips(spark, tmp_path, choice):
    characters = 'a ",\\#\r\n\t\0\x1a\x85\u2028\ufeff😀'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(characters, repeat=length)
    ]
    texts.append("long" * 100_000)
    courses = [
        {"degree_course_code": text, "degree_course_name": text} for text in texts
    ]
    tables = Tables(spark, write_tables(tmp_path / "data", degree_courses=courses))
    (export,) = export_catalogue(spark, tables, str(tmp_path), choice, EXPORT_TIME)
    actual_df = export.read("courses").select(
        "degree_course_code", "degree_course_name"
    )
    assert_same_rows(actual_df.fillna("") if choice == "csv" else actual_df, courses)


def test_empty_table_csv_includes_header(spark, empty_dir, tmp_path):
    (export,) = export_catalogue(
        spark, Tables(spark, empty_dir), str(tmp_path), "csv", EXPORT_TIME
    )
    assert read_part_files(export, "courses") == [",".join(COURSES.columns) + "\n"]
    assert [folder.name for folder in tmp_path.iterdir()] == ["csv"]


def test_manifest_records_export_date_and_section_row_counts(exports):
    sections = {"universities": 4, "courses": 11, "modules": 7, "requirements": 6}
    assert exports["json"].manifest() == {
        "export_date": "2026-01-05T06:30:00",
        "sections": sections,
    }


def test_unknown_format_is_rejected_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown export format"):
        export_catalogue(
            spark, Tables(spark, awkward_dir), str(tmp_path), "JSON", EXPORT_TIME
        )
    assert not any(tmp_path.iterdir())


def test_existing_export_is_not_overwritten(spark, exports, empty_dir):
    root = exports["csv"].root
    with pytest.raises(FileExistsError):
        export_catalogue(spark, Tables(spark, empty_dir), root, "csv", EXPORT_TIME)
    assert find_exports(spark, root) == list(exports.values())


def test_excel_export_restores_all_tables_exactly(exports, awkward_dir, store):
    restore(store, exports["excel"])
    for table in CATALOGUE:
        assert_same_rows(
            store.current()[table.name], read_rows(awkward_dir, table.name)
        )


@pytest.mark.parametrize(
    ("left_out", "old", "new", "complaint"),
    [
        ("manifest.json", "", "", "no manifest"),
        ("modules", "", "", "lacks the sections modules"),
        ("part-*", "", "", "has 0 rows"),
        ("", '"C1"', '"C1', "unreadable record"),
        (
            "",
            '"degree_course_period_years":2',
            '"degree_course_period_years":"two"',
            "unreadable record",
        ),
        ("", '"C1"', '"C2"', "repeated_keys=1"),
        ("", '"C1"', "null", "null_keys=1"),
        ("", '"Health Economics"', "null", "null_values=1"),
    ],
)
def test_restore_rejects_corrupt_export(
    exports, store, tmp_path, left_out, old, new, complaint
):
    corrupt_export = replace(exports["json"], root=str(tmp_path / "copy"))
    shutil.copytree(
        exports["json"].path(""),
        corrupt_export.path(""),
        ignore=shutil.ignore_patterns("*.crc", left_out),
    )
    for file in Path(corrupt_export.path("courses")).glob("part-*"):
        file.write_bytes(file.read_bytes().replace(old.encode(), new.encode()))
    with pytest.raises(InvalidExportError, match=complaint):
        restore(store, corrupt_export)
    assert not store.current().tables
