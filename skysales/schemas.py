"""Declared schemas of the inputs and the sentinel values of the enrichment.

Every input is read with one of these schemas rather than with inference, so a
feed that gains or loses fields never changes the shape of a job's output.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sentinels written where a customer or weather value is missing.
MISSING_TEXT = "NotAvailable"
MISSING_NUMBER = -999.0

# Header line of a landed sales CSV file.
SALES_CSV_HEADER = "order_id,customer_id,product_id,quantity,price,order_date"
SALES_CSV_COLUMNS = SALES_CSV_HEADER.split(",")

PRICE_TYPE = T.DecimalType(12, 2)

PURCHASE_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("order_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("src_file", T.StringType()),
    ]
)

CSV_LANDING = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

ADDRESS = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("suite", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField(
            "geo",
            T.StructType(
                [T.StructField("lat", T.StringType()), T.StructField("lng", T.StringType())]
            ),
        ),
    ]
)

COMPANY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("catchPhrase", T.StringType()),
        T.StructField("bs", T.StringType()),
    ]
)

CUSTOMER_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("address", ADDRESS),
        T.StructField("company", COMPANY),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_city", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CITY_OVERRIDES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("city", T.StringType())]
)

MART_COLUMNS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_order", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("not_null", T.BooleanType()),
        T.StructField("primary_key", T.BooleanType()),
        T.StructField("references_column", T.StringType()),
    ]
)

USER_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SALES_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

WEATHER_HISTORY = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("main_status", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("rain_mm", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
    ]
)

# One weather condition as the service reports it.
CONDITION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

# The part of a current-weather response body that the mart uses. Fields not
# named here (rain, snow, alerts, wind.gust, sys.type and so on) are ignored by
# from_json, and absent fields read as null.
WEATHER_BODY = T.StructType(
    [
        T.StructField(
            "coord",
            T.StructType(
                [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
            ),
        ),
        T.StructField("weather", T.ArrayType(CONDITION)),
        T.StructField("base", T.StringType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("temp_min", T.DoubleType()),
                    T.StructField("temp_max", T.DoubleType()),
                    T.StructField("pressure", T.LongType()),
                    T.StructField("humidity", T.LongType()),
                ]
            ),
        ),
        T.StructField("visibility", T.LongType()),
        T.StructField(
            "wind",
            T.StructType(
                [T.StructField("speed", T.DoubleType()), T.StructField("deg", T.LongType())]
            ),
        ),
        T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
        T.StructField("dt", T.LongType()),
        T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("timezone", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cod", T.LongType()),
    ]
)

INPUT_SCHEMAS = {
    "purchase_lines": PURCHASE_LINES,
    "csv_landing": CSV_LANDING,
    "customer_feed": CUSTOMER_FEED,
    "weather_responses": WEATHER_RESPONSES,
    "city_overrides": CITY_OVERRIDES,
    "mart_columns": MART_COLUMNS,
    "user_responses": USER_RESPONSES,
    "sales_files": SALES_FILES,
    "weather_history": WEATHER_HISTORY,
}
