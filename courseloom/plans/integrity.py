"""Integrity checks and profiling for the catalogue. Parquet enforces no constraints, so these report violations."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from courseloom.functions.text import clean_text
from courseloom.operators.keyed import (
    with_match_flag,
    lookup_join,
    anti_join,
    union_all,
)
from courseloom.schemas import (
    CATALOGUE,
    COURSES,
    MODULES,
    TEXT,
    TIME,
    UNIVERSITIES,
    CatalogueTable,
)
from courseloom.sources.tables import TableSet


def find_orphans(catalogue: TableSet) -> DataFrame:
    """Return one row per foreign key reference with no match in its parent table. Nulls are not violations."""

    def find_unmatched(
        child: CatalogueTable, column: str, parent: CatalogueTable
    ) -> DataFrame:
        child_rows = catalogue[child.name].where(F.col(column).isNotNull())
        unmatched = anti_join(
            child_rows,
            catalogue[parent.name].select(F.col(parent.key).alias(column)),
            column,
        )
        violations = unmatched.select(
            F.lit(child.name), child.key, F.lit(column), F.lit(parent.name), column
        )
        return violations.toDF(
            "child_table", "child_key", "column_name", "parent_table", "missing_value"
        )

    return union_all(
        find_unmatched(child, *foreign_key)
        for child in CATALOGUE
        for foreign_key in child.foreign_keys.items()
    )


def find_module_owner_mismatches(catalogue: TableSet) -> DataFrame:
    """Find modules whose university differs from their course's, and flag whether each university exists."""
    tables_by_side = {"module": MODULES, "course": COURSES}
    modules, courses = (
        catalogue[table.name].withColumnRenamed(
            "university_id", f"{side}_university_id"
        )
        for side, table in tables_by_side.items()
    )
    mismatches = (
        lookup_join(modules, courses, COURSES.key, "inner")
        .where(F.col("module_university_id") != F.col("course_university_id"))
        .select(
            MODULES.key, COURSES.key, "module_university_id", "course_university_id"
        )
    )
    for side in tables_by_side:
        university_ids = catalogue[UNIVERSITIES.name].select(
            F.col(UNIVERSITIES.key).alias(f"{side}_university_id")
        )
        mismatches = with_match_flag(
            mismatches,
            university_ids,
            f"{side}_university_id",
            f"{side}_university_known",
        )
    return mismatches


def count_constraint_violations(catalogue: TableSet) -> DataFrame:
    """Count the rows, null keys, duplicate keys and NOT NULL violations in each table."""

    def count_violations(table: CatalogueTable) -> DataFrame:
        nulls_per_row = sum(
            (F.col(name).isNull().cast("int") for name in table.not_null), F.lit(0)
        )
        key_counts = (
            catalogue[table.name]
            .groupBy(table.key)
            .agg(F.count("*").alias("rows"), F.sum(nulls_per_row).alias("nulls"))
        )
        has_key = F.col(table.key).isNotNull()
        return key_counts.agg(
            F.lit(table.name).alias("table_name"),
            F.sum("rows").alias("row_count"),
            F.sum(F.when(~has_key, F.col("rows"))).alias("null_keys"),
            F.count_if(has_key & (F.col("rows") > 1)).alias("repeated_keys"),
            F.sum("nulls").alias("null_values"),
        )

    return union_all(map(count_violations, CATALOGUE)).fillna(0)


def profile_columns(catalogue: TableSet) -> DataFrame:
    """Compute exact per-column counts of rows, nulls, distinct values, blank strings and strings that need cleaning.

    Each table is scanned once and unpivoted to (column, value) pairs, so each distinct string is cleaned once.
    """

    def profile_table(table: CatalogueTable) -> DataFrame:
        fields = table.schema.fields
        values = (
            F.unix_micros(field.name) if field.dataType == TIME else F.col(field.name)
            for field in fields
        )
        df = catalogue[table.name]
        unpivoted = df.select(
            F.posexplode(F.array(*(value.cast("string") for value in values))).alias(
                "place", "value"
            )
        )
        # One placeholder row per column keeps an empty table's columns in the result without affecting the counts.
        placeholders = df.sparkSession.range(0, len(fields), 1, 1).select(
            F.col("id").cast("int").alias("place")
        )
        value_counts = union_all(
            [unpivoted.groupBy("place", "value").count(), placeholders],
            fill_missing=True,
        )

        value = F.col("value")
        count = F.col("count")
        cleaned = F.col("cleaned")
        is_text = (
            F.lit([field.dataType == TEXT for field in fields])[F.col("place")]
            & value.isNotNull()
        )
        column_name = F.lit(table.columns)[F.col("place")]
        return (
            value_counts.withColumn("cleaned", F.when(is_text, clean_text(value)))
            .groupBy(
                F.lit(table.name).alias("table_name"), column_name.alias("column_name")
            )
            .agg(
                F.sum(count).alias("row_count"),
                F.sum(F.when(value.isNull(), count)).alias("null_count"),
                F.count(value).alias("distinct_count"),
                F.sum(F.when(cleaned == "", count)).alias("blank_count"),
                F.sum(F.when(cleaned != value, count)).alias("untidy_count"),
            )
        )

    return union_all(map(profile_table, CATALOGUE)).fillna(0)


def describe_columns(
    df: DataFrame, get_aggregates: Callable[[StructField], Mapping[str, Column]]
) -> DataFrame:
    """Return one row per column with its name, position, type and the given aggregates, using a single scan."""

    def describe_field(position: int, field: StructField) -> Column:
        metadata = {
            "column_name": field.name,
            "position": position,
            "data_type": field.dataType.simpleString(),
        }
        return F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in {**metadata, **get_aggregates(field)}.items()
            )
        )

    columns = F.array(
        *(
            describe_field(position, field)
            for position, field in enumerate(df.schema, start=1)
        )
    )
    return df.agg(columns.alias("columns")).select(F.inline("columns"))


def describe_table_schemas(catalogue: TableSet) -> DataFrame:
    """List every column of the catalogue tables with its constraints and its table's row count."""

    def describe_table(table: CatalogueTable) -> DataFrame:
        parent_tables = {
            column: parent.name for column, parent in table.foreign_keys.items()
        }

        def get_field_metadata(field: StructField) -> Mapping[str, Column]:
            return {
                "is_key": F.lit(field.name == table.key),
                "required": F.lit(field.name in table.required),
                "refers_to": F.lit(parent_tables.get(field.name)).cast("string"),
                "row_count": F.count("*"),
            }

        return describe_columns(catalogue[table.name], get_field_metadata).select(
            F.lit(table.name).alias("table_name"), "*"
        )

    return union_all(map(describe_table, CATALOGUE))


def summarise_tables(catalogue: TableSet) -> DataFrame:
    """Return the row count, column names and key range of each catalogue table."""
    return union_all(
        catalogue[table.name].agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(catalogue[table.name].columns).alias("column_names"),
            F.min(table.key).alias("least_key"),
            F.max(table.key).alias("greatest_key"),
        )
        for table in CATALOGUE
    )
