"""Raw weather-service responses: choosing, parsing and landing the current weather per city.

Each requested city may have been looked up several times, with failures
(status 404, 429, 500), bodies cut off mid-JSON, and answers whose optional
fields come and go. A response is usable when its status is below 400 and its
body is a JSON object. The current weather of a requested city is its latest
usable response; it is parsed with a declared schema, flattened and landed
once, so every consumer sees the same weather.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import WEATHER_BODY
from ..session import land

LANDED_WEATHER_COLUMNS = [
    "requested_city",
    "request_id",
    "city",
    "base",
    "visibility",
    "dt",
    "timezone",
    "city_id",
    "cod",
    "coord_lon",
    "coord_lat",
    "main_temp",
    "main_feels_like",
    "main_temp_min",
    "main_temp_max",
    "main_pressure",
    "main_humidity",
    "wind_speed",
    "wind_deg",
    "clouds_all",
    "sys_country",
    "conditions",
]


def is_usable(status: Column, body: Column) -> Column:
    """Status below 400 and a body that parses as a JSON object (not an array, scalar or broken text)."""
    return (status < 400) & F.json_object_keys(body).isNotNull()


def _recency() -> Column:
    # Latest call first; calls at the same moment are ordered by their id.
    return F.struct(F.col("requested_at"), F.col("request_id"))


def choose_current_responses(responses: DataFrame) -> DataFrame:
    """The latest usable response per requested city: (requested_city, request_id, body)."""
    usable = responses.where(is_usable(F.col("status"), F.col("body")))
    chosen = F.max_by(F.struct("request_id", "body"), _recency())
    return usable.groupBy("requested_city").agg(chosen.alias("_c")).select(
        "requested_city", F.col("_c.request_id").alias("request_id"), F.col("_c.body").alias("body")
    )


def parse_weather_body(chosen: DataFrame) -> DataFrame:
    """Parse response bodies with the declared schema into one flat row each.

    Unknown fields are dropped, absent ones and fields of the wrong type are null.
    """
    j = F.from_json(F.col("body"), WEATHER_BODY)
    parsed = chosen.select("requested_city", "request_id", j.alias("w"))

    def w(path: str) -> Column:
        return F.col("w." + path)

    return parsed.select(
        "requested_city",
        "request_id",
        w("name").alias("city"),
        w("base").alias("base"),
        w("visibility").alias("visibility"),
        w("dt").alias("dt"),
        w("timezone").alias("timezone"),
        w("id").alias("city_id"),
        w("cod").alias("cod"),
        w("coord.lon").alias("coord_lon"),
        w("coord.lat").alias("coord_lat"),
        w("main.temp").alias("main_temp"),
        w("main.feels_like").alias("main_feels_like"),
        w("main.temp_min").alias("main_temp_min"),
        w("main.temp_max").alias("main_temp_max"),
        w("main.pressure").alias("main_pressure"),
        w("main.humidity").alias("main_humidity"),
        w("wind.speed").alias("wind_speed"),
        w("wind.deg").alias("wind_deg"),
        w("clouds.all").alias("clouds_all"),
        w("sys.country").alias("sys_country"),
        w("weather").alias("conditions"),
    )


def current_weather(responses: DataFrame) -> DataFrame:
    """The current weather per requested city, as a lazy plan (not landed)."""
    return parse_weather_body(choose_current_responses(responses))


def land_weather_lookups(responses: DataFrame) -> DataFrame:
    """The current weather per requested city, landed once in the checkpoint folder.

    Landing fixes the result: later actions read the landed rows and never
    re-evaluate the choice or the parse.
    """
    return land(current_weather(responses))


def single_conditions(landed: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per returned city, that of its latest response, with no more than its first condition."""
    times = responses.select("request_id", "requested_at")
    latest = F.max_by(F.struct(*landed.columns), _recency())
    chosen = landed.join(times, "request_id").where("city is not null").groupBy("city").agg(latest.alias("_w")).select("_w.*")
    return chosen.withColumn("conditions", F.slice("conditions", 1, 1))


def lookup_report(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """How the lookups of each requested city went.

    calls and usable_calls count its responses, last_status is the status of
    its latest call, returned_name the name in its chosen response, and
    name_differs whether that name is not exactly the requested text.
    """
    per_city = responses.groupBy("requested_city").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(is_usable(F.col("status"), F.col("body"))).alias("usable_calls"),
        F.max_by(F.col("status"), _recency()).alias("last_status"),
    )
    names = landed.select("requested_city", F.col("city").alias("returned_name"))
    return per_city.join(names, "requested_city", "left").select(
        "requested_city",
        "calls",
        "usable_calls",
        "last_status",
        "returned_name",
        (F.col("returned_name") != F.col("requested_city")).alias("name_differs"),
    )


def _reference_sql() -> dict[str, str]:
    from ..sqltext import fragment, with_ctes

    landed = fragment("skysales.sources", "landed_weather")
    report = """
        SELECT p.requested_city, p.calls, p.usable_calls, l.last_status, w.city AS returned_name,
               (w.city <> p.requested_city) AS name_differs
        FROM (SELECT requested_city, count(*) AS calls,
                     count(*) FILTER (WHERE status < 400 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT') AS usable_calls
              FROM weather_responses GROUP BY requested_city) p
        JOIN (SELECT requested_city, status AS last_status FROM (
                SELECT *, row_number() OVER (PARTITION BY requested_city ORDER BY requested_at DESC, request_id DESC) AS rn
                FROM weather_responses) WHERE rn = 1) l ON l.requested_city = p.requested_city
        LEFT JOIN landed_weather w ON w.requested_city = p.requested_city"""
    return {
        "land_weather_lookups": with_ctes([landed], "SELECT * FROM landed_weather"),
        "failed_city_lookups": with_ctes([landed], report),
    }


# Reference SQL (DuckDB over the input tables) for the weather jobs.
WEATHER_REFERENCE_SQL: dict[str, str] = _reference_sql()
