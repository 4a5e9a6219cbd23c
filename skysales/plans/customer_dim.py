"""The current customer table, kept by merging feed records into it by id.

The stored table holds the newest flattened record per id with its
``fetched_at``; a merge keeps, per id, the newer of the stored and incoming
records, so rerunning a merge or merging older records changes nothing. City
overrides are applied when the table is read, so a corrected override list
takes effect without rewriting the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.feed import CUSTOMER_COLUMNS, apply_city_overrides, flatten_user_feed, latest_records
from ..sources.table_set import TableSet

STORED_COLUMNS = CUSTOMER_COLUMNS + ["fetched_at"]


def merge_records(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Newest record per id over the stored table and incoming flat records; of two with one time the incoming one."""
    both = incoming.select(*STORED_COLUMNS, F.struct("fetched_at", F.lit(1)).alias("_age"))
    if stored is not None:
        both = both.union(stored.select(*STORED_COLUMNS, F.struct("fetched_at", F.lit(0)).alias("_age")))
    return latest_records(both, ts="_age").select(*STORED_COLUMNS)


def upsert_customer_table(tables: TableSet, feed: DataFrame, overrides: DataFrame) -> DataFrame:
    """Merge ``feed`` into the stored table ``customers`` and return the current customers."""
    change = tables.change()
    change.replace("customers", merge_records(change.read("customers"), flatten_user_feed(feed)))
    change.publish()
    return apply_city_overrides(change.read("customers"), overrides).select(*CUSTOMER_COLUMNS)
