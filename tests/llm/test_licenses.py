import random

import duckdb
import pytest

from courseloom.llm.license_templates import NOTICES, Template
from courseloom.llm.licenses import scan_licenses
from courseloom.llm.queries import license_findings
from courseloom.llm.sql import sql_for
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    get_plan_string,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, collect_as_dict


def test_base_phrases_match_sql(spark):
    rng = random.Random(0)
    parts = [
        "MIT ",
        "mit-",
        "Apache\n",
        "general ",
        "PUBLIC_",
        "License ",
        "license.",
        "licenses ",
        "é",
        "İ",
        " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)]
    texts += [generate_text(0, 200_000) + " mit license", "mit license " * 20_000]
    docs = create_documents_df(spark, make_edge_case_rows() + make_document_rows(texts))
    conn = duckdb.connect()
    conn.register("documents", docs.select("doc_id", "text").toArrow())
    expected = conn.sql(sql_for("license_name_places")).to_arrow_table()
    assert_same_rows(
        scan_licenses(docs).select(expected.column_names), expected.to_pylist()
    )


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{generate_text(doc_id, 30)} {notice.text} {generate_text(doc_id, 30)}"
        for doc_id, notice in enumerate(NOTICES)
    ]
    matches_by_doc = collect_as_dict(
        scan_licenses(create_documents_df(spark, make_document_rows(texts))),
        "doc_id",
        "matches",
    )
    for doc_id, notice in enumerate(NOTICES):
        assert (notice.label, 30) in [
            (match["label"], match["start"]) for match in matches_by_doc[doc_id]
        ]


def test_fuzzy_match_allows_edits_only_outside_key_phrases(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    )
    texts = [
        notice,
        notice.replace("are permitted", "are hereby allowed"),
        notice.replace("binary", "printed"),
        "Redistribution and use in source and binary forms is forbidden",
        " ".join(reversed(notice.split())),
    ]
    exact, edited, *unmatched = collect_sorted_tuples(
        scan_licenses(create_documents_df(spark, make_document_rows(texts))),
        "doc_id",
        "labels",
        "score",
    )
    assert exact[1:] == ("bsd", 1.0) and edited[1] == "bsd" and 0.9 < edited[2] < 1
    assert [row[1:] for row in unmatched] == [("", 0.0)] * 3


def test_labels_include_base_labels(spark):
    docs = create_documents_df(
        spark,
        make_document_rows(
            ["All rights reserved. See the GNU Lesser General Public License."]
        ),
    )
    assert collect_sorted_tuples(scan_licenses(docs), "base_labels", "labels") == [
        ("gpl", "all-rights-reserved,gpl,lgpl")
    ]


def test_template_requires_key_phrase():
    with pytest.raises(ValueError):
        Template("vague", "no brackets here")


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_scan_tokenizes_once_without_python_udf_or_shuffle(spark, data_root):
    plan = get_plan_string(license_findings(spark, f"{data_root}/sf0.001"))
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
