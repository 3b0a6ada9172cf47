"""Window functions for skewed keys that are too large for a single task.

`Window.partitionBy(key)` sends all rows of a key to one task. This module first range-partitions
the table evenly by (key, order), so a hot key spans as many partitions as it needs. Windows run
over each segment (the rows of one key in one partition), and values carried over from the key's
other segments are joined in. These are computed from at most two summary rows per partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseloom.operators.keyed import lookup_join
from courseloom.sources.scratch import materialise


@dataclass(frozen=True)
class Sequences:
    """Ordered rows per key. The ordering must have no ties within a key. Null is treated as a regular key."""

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition `df`. Spark samples it first, so expensive steps should be upstream of a shuffle."""
        partitioned = df.repartitionByRange(*key, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        # Range boundaries are sampled. Materialising keeps them stable across later stages and retries.
        return cls(materialise(partitioned), key, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column, keep: Sequence[str]) -> Self:
        """Filter rows and select the `keep` columns, preserving partition IDs for further annotation."""
        return replace(
            self,
            sliced=materialise(self.sliced.where(condition).select("_slice", *keep)),
        )

    def annotate(
        self,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        running_total: Column | None = None,
    ) -> Self:
        """Add a column for each supplied argument, named after that argument.

        `previous` (lag) and `following` (lead) are structs of the named columns from the adjacent rows,
        null at the ends of a sequence. `running_total` is the cumulative sum of a non-null expression,
        including the current row.
        """
        sort_key = F.struct(*self.order)
        segment_window = Window.partitionBy("_part").orderBy(*self.order)
        key_window = Window.partitionBy("_part.key").orderBy("_part._slice")
        aggregations, carry_cols, output_cols = [], {}, {}
        if previous:
            aggregations.append(F.max_by(F.struct(*previous), sort_key).alias("_last"))
            carry_cols["_before"] = F.lag("_last").over(key_window)
            output_cols["previous"] = F.coalesce(
                F.lag(F.struct(*previous)).over(segment_window), "_before"
            )
        if following:
            aggregations.append(
                F.min_by(F.struct(*following), sort_key).alias("_first")
            )
            carry_cols["_after"] = F.lead("_first").over(key_window)
            output_cols["following"] = F.coalesce(
                F.lead(F.struct(*following)).over(segment_window), "_after"
            )
        if running_total is not None:
            aggregations.append(F.sum(running_total).alias("_total"))
            carry_cols["_offset"] = F.sum("_total").over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            segment_cumsum = F.sum(running_total).over(
                segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            output_cols["running_total"] = segment_cumsum + F.coalesce(
                "_offset", F.lit(0)
            )

        # A single struct key makes the join null-safe and lets the join and the window share a shuffle.
        segments = self.sliced.withColumn(
            "_part", F.struct("_slice", F.struct(*self.key).alias("key"))
        )
        carryover = (
            segments.join(_boundary_segments(segments), "_part", "left_semi")
            .groupBy("_part")
            .agg(*aggregations)
            .select("_part", *(value.alias(name) for name, value in carry_cols.items()))
            .dropna(how="all", subset=list(carry_cols))
        )
        return replace(
            self,
            sliced=segments.join(carryover, "_part", "left")
            .withColumns(output_cols)
            .drop("_part", *carry_cols),
        )


def _boundary_segments(segments: DataFrame) -> DataFrame:
    """Return the first and last segment of each partition, the only ones whose key can span partitions."""
    boundaries = segments.groupBy("_slice").agg(
        F.array(F.min("_part"), F.max("_part")).alias("outer")
    )
    # Safe to broadcast: two keys per shuffle partition, regardless of table size.
    return F.broadcast(boundaries.select(F.explode("outer").alias("_part")))


def exact_medians(
    counts: DataFrame, key: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact `median` per key from a frequency table with one row per key and value."""
    sequences = Sequences.of(counts, key, [value_col])
    totals = sequences.rows.groupBy(*key).agg(F.sum(weight_col).alias("_all"))
    cumulative = lookup_join(
        sequences.annotate(running_total=F.col(weight_col)).rows, totals, key
    )
    lower_rank = F.col("running_total") - F.col(weight_col)
    upper_rank = F.col("running_total")
    median_rows = cumulative.where(
        (2 * lower_rank <= F.col("_all")) & (2 * upper_rank >= F.col("_all"))
    )
    return median_rows.groupBy(*key).agg(F.avg(value_col).alias("median"))
