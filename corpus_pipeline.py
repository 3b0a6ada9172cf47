"""Build training sequences from raw documents: filter toxic text, deduplicate, mix sources and pack.

    spark-submit corpus_pipeline.py DATA OUTPUT

Every stage processes the full text without truncation and treats null text as empty. All stages but the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from courseloom.llm.exact_dedup import drop_exact_duplicates
from courseloom.llm.mixing import mix_sources
from courseloom.llm.packing import explode_pieces
from courseloom.llm.queries import (
    SINGLE_EPOCH_MIX,
    read_table,
    toxicity_model,
    training_sequences,
)
from courseloom.llm.simhash import drop_near_duplicates
from courseloom.llm.toxicity import drop_toxic
from courseloom.session import build_session
from courseloom.sources.scratch import materialise


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Duplicate rows get the same result. If there are no labels, all rows are kept.
    """
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id (nulls last). Null text equals empty text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id (nulls last) per connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens to match the target weights. Null languages and sources are included."""
    return mix_sources(docs, SINGLE_EPOCH_MIX).select("document.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    Rows with null ids and duplicate rows are included.
    """
    return explode_pieces(training_sequences(docs))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data, output = sys.argv[1:]
    run(build_session(), data).write.parquet(output)
