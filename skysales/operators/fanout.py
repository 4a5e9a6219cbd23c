"""Aggregates over a one-to-many join without building the join.

The wide table repeats every sales line once per condition row of its
customer. Any sum or count over the wide rows, grouped by sales columns,
customer columns or both, equals

    sum over (customer, sales key, customer key) of
        [line aggregate of the customer's lines with that sales key]
      x [number of the customer's condition rows with that customer key]

So the lines are first reduced per (customer, sales key) with map-side
combining, the condition rows are counted per (customer, customer key), and
only these two reduced tables are joined. The line-level skew (one customer
may own a third of all lines) disappears in the partial aggregation before
any shuffle, and no line is ever repeated. A customer that still has many
reduced rows is split by the adaptive join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Measure:
    """A line-level aggregate that scales with the fan-out.

    ``kind`` is ``sum`` (exact sum of non-null values), ``count`` (non-null
    count), ``sumsq`` (exact sum of squares) or ``rows`` (row count).
    """

    kind: str
    column: str | None = None

    def line_agg(self) -> Column:
        c = F.col(self.column) if self.column else None
        if self.kind == "sum":
            return F.sum(c)
        if self.kind == "count":
            return F.count(c)
        if self.kind == "sumsq":
            return F.sum(c * c)
        if self.kind == "rows":
            return F.count(F.lit(1))
        raise ValueError(f"unknown measure kind {self.kind!r}")


def fanout_aggregate(
    lines: DataFrame,
    rows: DataFrame,
    line_key: str,
    row_key: str,
    line_groups: Sequence[str],
    row_groups: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate ``measures`` of ``lines`` over ``lines JOIN rows`` grouped by both sides' columns.

    ``lines`` joins ``rows`` on ``line_key = row_key`` (inner; null keys never
    match). ``line_groups`` are columns of ``lines``, ``row_groups`` columns of
    ``rows``. Sums of an empty or all-null group are null; callers decide the
    default. The result has the group columns and one column per measure.
    """
    per_line = (
        lines.where(F.col(line_key).isNotNull())
        .groupBy(F.col(line_key).alias("_lk"), *line_groups)
        .agg(*[m.line_agg().alias(f"_m_{name}") for name, m in measures.items()])
    )
    per_row = rows.groupBy(F.col(row_key).alias("_rk"), *row_groups).agg(F.count(F.lit(1)).alias("_fan"))
    joined = per_line.join(per_row, per_line["_lk"] == per_row["_rk"])
    return joined.groupBy(*line_groups, *row_groups).agg(
        *[F.sum(F.col(f"_m_{name}") * F.col("_fan")).alias(name) for name in measures]
    )


def fanout_value_counts(lines: DataFrame, rows: DataFrame, line_key: str, row_key: str, column: str) -> DataFrame:
    """(value, weight) of a column of ``lines`` over ``lines JOIN rows``: distinct non-null values and their joined rows."""
    value = F.col(column).cast("double").alias("value")
    counted = fanout_aggregate(lines.withColumn("_value", value).where("_value is not null"), rows, line_key, row_key, ["_value"], [], {"weight": Measure("rows")})
    return counted.select(F.col("_value").alias("value"), "weight")
