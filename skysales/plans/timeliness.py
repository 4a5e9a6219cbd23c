"""How current the inputs are: sales lines against their order dates, weather against the orders it is attached to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..streaming.sales_streams import on_time

LINE = ["customer_id", "order_id", "product_id", "quantity", "price", "order_date"]


def late_lines_by_source_file(lines: DataFrame) -> DataFrame:
    """Per landed file: its lines, those that came too late, and those loaded before, from whatever file.

    A line is late from the third day after its order date on; without an
    order date it is not. Copies that arrived first and together are repeats
    and not counted as replayed.
    """
    # Copies are counted before the window, so a line repeated without end is a few rows there.
    copies = lines.groupBy(*LINE, "src_file", "loaded_at").agg(F.count("*").alias("n"))
    first = F.min("loaded_at").over(Window.partitionBy(*LINE))
    return copies.withColumn("replayed", F.col("loaded_at") > first).groupBy("src_file").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(~on_time(), F.col("n")).otherwise(0)).alias("late_lines"),
        F.sum(F.when(F.col("replayed"), F.col("n")).otherwise(0)).alias("replayed_lines"),
    )


def weather_lookup_freshness(landed: DataFrame, responses: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Hours from the latest order in a city to the weather response that is attached to it.

    One row per landed lookup. The time counts from the start of the order's
    day and is negative if the response came earlier; without a dated order it
    is null, and so is the date.
    """
    orders = lines.groupBy("customer_id").agg(F.max("order_date").alias("order_date"))
    by_city = (
        customers.select("id", "address_city").join(orders, F.col("id") == F.col("customer_id"))
        .groupBy("address_city").agg(F.max("order_date").alias("latest_order_date"))
    )
    asked = landed.select("requested_city", "request_id", "city").join(responses.select("request_id", "requested_at"), "request_id")
    day = F.col("latest_order_date").cast("timestamp_ntz")
    return asked.join(by_city, F.col("city") == F.col("address_city"), "left").select(
        "requested_city", "request_id", "requested_at", "latest_order_date",
        (F.timestamp_diff("MICROSECOND", day, F.col("requested_at")) / 3.6e9).alias("hours_apart"),
    )


LATE_LINES_REFERENCE_SQL = """
WITH first_loads AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY customer_id, order_id, product_id, quantity, price, order_date) AS first_loaded
  FROM purchase_lines
)
SELECT src_file, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at >= order_date + INTERVAL 3 DAY) AS late_lines,
       count(*) FILTER (WHERE loaded_at > first_loaded) AS replayed_lines
FROM first_loads GROUP BY src_file
"""
