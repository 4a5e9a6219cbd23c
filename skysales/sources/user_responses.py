"""Customer records out of the JSON arrays that the customer service answers with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .feed import CUSTOMER_COLUMNS

# Where each text column of a customer stands in the service's user object.
TEXT_PATHS = {
    "name": "$.name",
    "username": "$.username",
    "email": "$.email",
    "phone": "$.phone",
    "website": "$.website",
    "address_street": "$.address.street",
    "address_suite": "$.address.suite",
    "address_city": "$.address.city",
    "address_zipcode": "$.address.zipcode",
    "address_geo_lat": "$.address.geo.lat",
    "address_geo_lng": "$.address.geo.lng",
    "company_name": "$.company.name",
    "company_catchphrase": "$.company.catchPhrase",
    "company_bs": "$.company.bs",
}


def _typed(user: str, path: str, json_type: str, spark_type: str) -> Column:
    """The value at ``path`` if it has that JSON type, without turning numbers into text or back."""
    value = F.try_variant_get(F.col(user), path, "variant")
    return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(F.col(user), path, spark_type))


def customer_records(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One flat record per customer and time of request.

    Failed responses, and bodies that are not one JSON array, give nothing;
    nor do users without a whole number as id. Of several records of a customer
    at one time the last of the latest request counts. Fields that are missing
    or of another type are null. Columns of the responses named in ``keep`` follow.
    """
    # Text after the array would go unnoticed, so the body has to stand between brackets with a mark behind it.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("\n,0]"))).try_cast("array<variant>")
    whole = F.when((F.size("framed") == 2) & F.schema_of_variant(F.get("framed", 0)).startswith("ARRAY"), F.get("framed", 0))
    users = (
        responses.where("status < 400")
        .select("request_id", F.col("requested_at").alias("fetched_at"), framed.alias("framed"), *keep)
        .select("request_id", "fetched_at", *keep, F.posexplode(whole.try_cast("array<variant>")).alias("position", "user"))
    )
    record = users.select(
        _typed("user", "$.id", "BIGINT", "bigint").alias("id"), "fetched_at", F.struct("request_id", "position").alias("place"),
        F.struct(*[_typed("user", path, "STRING", "string").alias(c) for c, path in TEXT_PATHS.items()], *keep).alias("texts"),
    )
    last = record.where("id is not null").groupBy("id", "fetched_at").agg(F.max_by("texts", "place").alias("texts"))
    return last.select("id", "texts.*", "fetched_at").select(*CUSTOMER_COLUMNS, "fetched_at", *keep)


def add_new_records(records: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Those of ``records`` that the stored feed does not hold yet."""
    if stored is None:
        return records
    known = stored.select(F.col("id").alias("_id"), F.col("fetched_at").alias("_at"))
    return records.join(known, (F.col("id") == F.col("_id")) & F.col("fetched_at").eqNullSafe(F.col("_at")), "left_anti")
