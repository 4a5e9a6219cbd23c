"""Sales of each city and day beside the weather of that day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEATHER = ["main_status", "temp", "rain_mm", "wind_speed", "humidity"]


def city_day_sales(lines: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """One row per city and day with sales, a weather report or both.

    Of several reports of a day the latest counts. Lines without a date, or of
    a customer without a city, take no part. Lines are summed per customer and
    day before they meet the customers, so a customer with very many lines is
    a row a day in the join.
    """
    by_customer = lines.where("order_date is not null and customer_id is not null").groupBy("customer_id", "order_date").agg(
        F.count("*").alias("lines"), F.sum("price").alias("price"), F.sum("quantity").alias("quantity")
    )
    cities = customers.where("address_city is not null").select(F.col("id").alias("customer_id"), F.col("address_city").alias("city"))
    sales = by_customer.join(cities, "customer_id").groupBy("city", F.col("order_date").alias("day")).agg(
        F.sum("lines").alias("lines"), F.sum("price").cast("double").alias("total_price"), F.sum("quantity").alias("total_quantity")
    )
    reports = history.where("city is not null and day is not null").groupBy("city", "day").agg(
        F.max_by(F.struct(*WEATHER), F.struct("reported_at", "report_id")).alias("report")
    )
    return sales.join(reports, ["city", "day"], "full").select(
        "city", "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "total_price", "total_quantity")],
        F.col("report").isNotNull().alias("has_report"), "report.*",
    )


def sales_lift_by_weather(city_days: DataFrame) -> DataFrame:
    """Sales on days of each kind of weather, against what the same cities sell on an average day.

    A city's average is over all of its days with a known kind of weather,
    days without sales included.
    """
    kinds = city_days.where("main_status is not null").groupBy("city", "main_status").agg(
        F.count("*").alias("city_days"), F.sum("total_price").alias("total_price")
    )
    normal = kinds.groupBy("city").agg((F.sum("total_price") / F.sum("city_days")).alias("normal"))
    by_kind = kinds.join(normal, "city").groupBy("main_status").agg(
        F.sum("city_days").alias("city_days"), F.sum("total_price").alias("total_price"),
        F.sum(F.col("city_days") * F.col("normal")).alias("expected_price"),
    )
    return by_kind.withColumn("lift", F.try_divide("total_price", "expected_price"))
