"""Small input folders built by tests, written with the declared input schemas."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from skysales.schemas import INPUT_SCHEMAS


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="skysales-test-")


def write_table(spark: SparkSession, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, INPUT_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def copy_layout(spark: SparkSession, source_folder: str, folder: str) -> None:
    """Copy the mart layout table (a fixed description of the four tables) into ``folder``."""
    spark.read.parquet(os.path.join(source_folder, "mart_columns.parquet")).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "mart_columns.parquet")
    )


def feed_record(id_, city, company=None, fetched=dt.datetime(2023, 5, 20, 12, 0), name=None, lat="1.5", lng="2.5"):
    """One customer feed record; names, emails and companies are made up for the test."""
    return (
        id_,
        name or f"User {id_}",
        f"user{id_}",
        f"user{id_}@example.test",
        f"555-{id_:04d}",
        "example.test",
        (f"{id_} Test Street", "Suite 1", city, "00001", (lat, lng)),
        (company or f"Company {id_}", "Made-up catch phrase", "made-up bs"),
        fetched,
    )


def weather_body(name, country, conditions, temp=290.0, humidity=50, speed=1.5, pressure=1010, extra=None):
    """A current-weather response body made up for the test."""
    body = {
        "coord": {"lon": 1.0, "lat": 2.0},
        "weather": [{"id": cid, "main": main, "description": desc, "icon": "x1"} for cid, main, desc in conditions]
        if conditions is not None
        else None,
        "base": "stations",
        "main": {"temp": temp, "feels_like": temp - 1, "temp_min": temp - 2, "temp_max": temp + 2, "pressure": pressure, "humidity": humidity},
        "visibility": 10000,
        "wind": {"speed": speed, "deg": 90},
        "clouds": {"all": 20},
        "dt": 1684677202,
        "sys": {"type": 1, "id": 1, "country": country, "sunrise": 1, "sunset": 2},
        "timezone": 3600,
        "id": 42,
        "name": name,
        "cod": 200,
    }
    if extra:
        body.update(extra)
    return json.dumps(body)


def sales_line(order_id, customer_id, product_id, quantity, price, order_date, loaded_at=None, src="test.csv"):
    d = dt.date.fromisoformat(order_date) if isinstance(order_date, str) else order_date
    loaded = loaded_at or (dt.datetime.combine(d, dt.time(10, 0)) if d else dt.datetime(2023, 1, 1))
    return (order_id, customer_id, product_id, quantity, None if price is None else Decimal(str(price)), d, loaded, src)


def hand_worked_folder(spark: SparkSession, layout_source: str) -> str:
    """Users 1, 2 and 5 in Alpha, 3 in Beta, 4 in Nowhere; Alpha has rain, Beta rain and mist, Nowhere fails."""
    folder = new_folder()
    write_table(
        spark,
        folder,
        "customer_feed",
        [feed_record(1, "Alpha"), feed_record(2, "Alpha"), feed_record(3, "Beta"), feed_record(4, "Nowhere"), feed_record(5, "Alpha")],
    )
    write_table(spark, folder, "city_overrides", [(77, "Elsewhere")])
    t = dt.datetime(2023, 5, 21, 8, 0)
    write_table(
        spark,
        folder,
        "weather_responses",
        [
            (1, "Alpha", t, 200, weather_body("Alpha", "AA", [(500, "Rain", "light rain")])),
            (2, "Beta", t, 200, weather_body("Beta", "BB", [(500, "Rain", "light rain"), (701, "Mist", "mist")])),
            (3, "Nowhere", t, 404, json.dumps({"cod": "404", "message": "city not found"})),
        ],
    )
    write_table(
        spark,
        folder,
        "purchase_lines",
        [
            sales_line(100, 1, 1, 2, "10.00", "2023-01-01"),
            sales_line(101, 1, 2, 1, "20.00", "2023-01-02"),
            sales_line(100, 2, 1, 3, "5.00", "2022-12-31"),
            sales_line(102, 3, 2, 4, "7.50", "2023-01-02"),
            sales_line(103, 4, 3, 1, "1.25", "2024-02-29"),
            sales_line(103, 4, 3, 1, "1.25", "2024-02-29"),
            sales_line(104, 99, 3, 9, "99.00", "2023-01-03"),
        ],
    )
    write_table(spark, folder, "csv_landing", [("landing/a.csv", 1, "order_id,customer_id,product_id,quantity,price,order_date")])
    copy_layout(spark, layout_source, folder)
    return folder
