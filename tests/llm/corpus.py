"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """
    row hash digest winner group fingerprint component_id score epoch domain n_tokens quota end words matches ids
    start length measure toxic count
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "12345 !!! ...",
    "ÄÖÜ äöü İ K ß ΟΔΟΣ 日本語のテキスト 🙂 é",
    "no break space \u0085 here\x1c and\x00there 　\n\n  end  ",
    "it's <|endoftext|> we'll see, e.g. 3.14, 1,000.",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi su te ra no vi"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a multi-megabyte text, nulls in each column, a duplicate ID and a duplicate row."""
    rows = [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)
    ]
    return rows + [
        (2000, generate_text(1, 700_000), "en", None),
        (None, generate_text(2, 30), None, "web"),
        (2001, generate_text(3, 30), "de", "web"),
        (2001, generate_text(4, 30), "de", "web"),
        *[(-5, generate_text(5, 30), "en", "books")] * 2,
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names and types could break an operator."""
    extra_columns = {
        **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")),
        "a.b": F.create_map(F.lit(1), F.lit(2)),
    }
    return (
        create_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns(extra_columns)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_plan_string(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
