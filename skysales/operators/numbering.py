"""Consecutive numbers for the rows of a distributed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import land


def number_rows(rows: DataFrame, first: int | Column = 1, name: str = "number") -> DataFrame:
    """``rows`` with consecutive whole numbers from ``first``, in the order of partitions and of rows in them.

    Rows are landed once and counted per partition. The counts of the partitions
    before, one row each, tell where a partition's numbers begin.
    """
    # Spark's ids hold the partition in the upper bits and the row's place in the lower 33.
    placed = land(rows.withColumn("_place", F.monotonically_increasing_id()).withColumn("_of", F.shiftright("_place", 33)))
    sizes = placed.groupBy("_of").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = sizes.select("_of", before.alias("_before"))
    first = F.lit(first) if isinstance(first, int) else first
    number = first + F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(begins), "_of").select(*rows.columns, number.cast("bigint").alias(name))
