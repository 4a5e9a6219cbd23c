"""The customer feed: flattening, latest record per customer, city overrides.

The feed holds one nested record per customer per fetch; a customer fetched
again later gets a newer record. The current customer dimension is the newest
record of each id with the city overrides applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nested import flatten_structs

CUSTOMER_COLUMNS = [
    "id",
    "name",
    "username",
    "email",
    "phone",
    "website",
    "address_street",
    "address_suite",
    "address_city",
    "address_zipcode",
    "address_geo_lat",
    "address_geo_lng",
    "company_name",
    "company_catchphrase",
    "company_bs",
]

def flatten_user_feed(feed: DataFrame) -> DataFrame:
    """One flat row per feed record: nested fields become underscore-joined lower-case columns.

    Values are copied unchanged; a null struct gives nulls in all its columns.
    """
    return flatten_structs(feed)


def latest_records(flat: DataFrame, key: str = "id", ts: str = "fetched_at") -> DataFrame:
    """The record with the greatest ``ts`` per ``key``.

    Records equal in key and timestamp are identical, so the choice among
    them does not matter. ``max_by`` is a partial aggregate: each task keeps
    only its newest record per key before the shuffle.
    """
    others = [c for c in flat.columns if c != key]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(ts))
    return flat.where(F.col(key).isNotNull()).groupBy(key).agg(newest.alias("_r")).select(key, *[F.col("_r")[c].alias(c) for c in others])


def apply_city_overrides(customers: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace ``address_city`` by the override city for the ids listed in ``overrides``.

    The override wins even where the record's city or whole address is null.
    Override ids that match no customer add no row.
    """
    o = overrides.select(F.col("id").alias("_oid"), F.col("city").alias("_ocity"))
    joined = customers.join(o, customers["id"] == o["_oid"], "left")
    return joined.select(
        *[
            F.when(F.col("_oid").isNotNull(), F.col("_ocity")).otherwise(F.col(c)).alias(c) if c == "address_city" else F.col(c)
            for c in customers.columns
        ]
    )


def current_customers(feed: DataFrame, overrides: DataFrame) -> DataFrame:
    """The customer dimension: newest flattened record per id, city overrides applied."""
    latest = latest_records(flatten_user_feed(feed))
    return apply_city_overrides(latest, overrides).select(*CUSTOMER_COLUMNS)


def _reference_sql() -> dict[str, str]:
    from ..sqltext import fragment, with_ctes

    customers = fragment("skysales.sources", "current_customers")
    return {
        "flatten_user_feed": with_ctes([customers], "SELECT * FROM feed_flat"),
        "upsert_customer_dim": with_ctes([customers], "SELECT * FROM current_customers"),
    }


# Reference SQL (DuckDB over the input tables) for the feed jobs.
FEED_REFERENCE_SQL: dict[str, str] = _reference_sql()
