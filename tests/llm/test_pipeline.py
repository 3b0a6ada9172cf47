import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courseloom.llm import queries
from courseloom.llm.sql import sql_for
from courseloom.sources.scratch import materialise
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, create_df


def write_data_dir(spark, data_dir, rows: list[tuple]) -> str:
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_filters_rows_and_remaining_docs_are_packed(
    spark, data_root, tmp_path
):
    input_dir = str(tmp_path)
    sample_df = queries.read_table(spark, f"{data_root}/sf0.01", "documents")
    near_duplicates_df = sample_df.where("doc_id < 50").withColumns(
        {
            "doc_id": F.col("doc_id") + 1_000_000,
            "text": F.concat("text", F.lit(" more")),
        }
    )
    sample_df.union(near_duplicates_df).write.parquet(f"{input_dir}/documents.parquet")
    shutil.copy(f"{data_root}/sf0.01/labels.parquet", input_dir)

    docs = queries.read_table(spark, input_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialise(stage(spark, docs, input_dir))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        assert 0.7 * docs.count() < filtered_df.count() < docs.count()
        docs = filtered_df
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, input_dir).where("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs, "doc_id")


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    packed = collect_sorted_tuples(
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, make_edge_case_rows())
        ).where("piece = 0"),
        "doc_id",
    )
    # Deduplication keeps one of the null, empty and blank texts, and one of the duplicate rows.
    assert [doc_id for (doc_id,) in packed] == [
        -5,
        1001,
        *range(1003, 1009),
        2000,
        2001,
        2001,
        None,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, "exact_copies"),
        (queries.license_findings, "license_name_places"),
    ],
)
def test_queries_match_reference_sql(spark, data_root, query, statement):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view("documents")
    expected = conn.sql(sql_for(statement)).to_arrow_table()
    assert_same_rows(
        query(spark, f"{data_root}/sf0.01").select(expected.column_names),
        expected.to_pylist(),
    )
