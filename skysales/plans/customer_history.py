"""Every version of each customer's record, with the time span in which it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _beside(records: DataFrame, value: Column, name: str, ahead: bool) -> DataFrame:
    """``records`` with ``value`` of the same customer's next or previous record.

    Neighbours are looked up within a day, and between days among one row a
    day, so a customer who is fetched without end is not one task.
    """
    rows = records.withColumn("_day", F.to_date("fetched_at")).withColumn("_value", value)
    step, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    edges = rows.groupBy("id", "_day").agg(edge("_value", "fetched_at").alias("_edge"))
    edges = edges.withColumn("_edge", step("_edge").over(Window.partitionBy("id").orderBy("_day")))
    within = step("_value").over(Window.partitionBy("id", "_day").orderBy("fetched_at"))
    return rows.withColumn("_within", within).join(edges, ["id", "_day"]).select(*records.columns, F.coalesce("_within", "_edge").alias(name))


def customer_versions(flat: DataFrame) -> DataFrame:
    """Versions of the flattened records ``flat``: their columns, valid_from, valid_to and is_current.

    A record that equals the one before it in all but ``fetched_at`` continues
    its version. Records without id or time are left out.
    """
    details = [c for c in flat.columns if c != "fetched_at"]
    records = flat.where("id is not null and fetched_at is not null").distinct()
    compared = _beside(records, F.struct(*details), "before", ahead=False)
    starts = compared.where(~F.struct(*details).eqNullSafe(F.col("before"))).select(*records.columns)
    return _beside(starts, F.col("fetched_at"), "valid_to", ahead=True).select(
        *details, F.col("fetched_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
