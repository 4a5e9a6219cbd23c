"""Structured Streaming jobs over arriving sales lines and customer feed records.

Each job reads a landed table as a file stream (new files are picked up as
they land), keeps its state in the Spark state store under a checkpoint, and
writes its result table through ``foreachBatch``:

* small results (per condition, per day, per hour) are written whole each
  micro-batch in complete mode, which is idempotent on retry;
* distinct lines are logged per batch, one folder per batch id, and summed
  when read; this log takes the place of Spark's state;
* customers are written in update mode as an append-only log of changed keys,
  one folder per batch id, and read back as the newest entry per key. Rewriting a batch's folder on retry makes
  the log exactly-once without a transactional table format.

A stopped job restarts from its checkpoint: files already processed are not
read again, and state carries on, so lines are neither lost nor counted
twice. ``run_available`` processes everything available and returns.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..sources.feed import CUSTOMER_COLUMNS, apply_city_overrides, flatten_user_feed


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one Parquet file.

    A single file is streamed from its folder with a name filter, since file
    streams list folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path.rstrip("/")))
    if single:
        return reader.option("pathGlobFilter", os.path.basename(path.rstrip("/"))).parquet(os.path.dirname(path.rstrip("/")))
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job."""

    root: str

    def checkpoint(self, name: str = "main") -> str:
        return os.path.join(self.root, "_checkpoints", name)

    def output(self, name: str = "result") -> str:
        return os.path.join(self.root, name)


def run_available(writer: DataStreamWriter) -> None:
    """Start the query, process all data available now, and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def overwrite_sink(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch sink writing the whole (complete-mode) result to ``path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)

    return sink


def update_log_sink(path: str):
    """foreachBatch sink appending an update-mode batch as its own folder (rewritten on retry)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"_batch={batch_id}"))

    return sink


def read_update_log(spark: SparkSession, path: str, keys: list[str], schema: str | T.StructType) -> DataFrame:
    """The newest logged row per key (null keys match each other)."""
    try:
        log = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    others = [c for c in log.columns if c not in keys and c != "_batch"]
    newest = F.max_by(F.struct(*others), F.col("_batch"))
    return log.groupBy(*keys).agg(newest.alias("_r")).select(*keys, *[F.col("_r")[c].alias(c) for c in others])


# Jobs -------------------------------------------------------------------------


def versioned_merge_sink(path: str, delta_of: Callable[[DataFrame], DataFrame], keys: list[str], sums: list[str]):
    """foreachBatch sink adding each batch's delta to the previous result version.

    Version ``b`` is written from version ``b - 1`` (or the latest earlier
    one) plus the delta of batch ``b``, into its own folder, so a retried
    batch rewrites the same version and nothing is counted twice.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = delta_of(batch)
        previous = _latest_version(spark, path, below=batch_id)
        merged = delta if previous is None else previous.unionByName(delta)
        out = merged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
        out.write.mode("overwrite").parquet(os.path.join(path, f"v={batch_id}"))

    return sink


def _latest_version(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The newest result version (folders ``v=<batch>``), optionally older than ``below``."""
    try:
        versions = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if below is not None:
        versions = versions.where(F.col("v") < below)
    top = versions.agg(F.max("v")).first()[0]
    if top is None:
        return None
    return versions.where(F.col("v") == top).drop("v")


def stream_sales_by_condition(lines: DataFrame, conditions: DataFrame, paths: StreamPaths) -> DataFrame:
    """Keep sales per weather condition group current while lines stream in.

    ``conditions`` is the static customer x condition table. Each micro-batch
    is reduced per customer first (map-side combined, so a customer owning a
    large share of a batch never lands in one task), multiplied by the
    customer's condition rows per group, and added to the previous result
    version with exact decimal sums.
    """
    from ..operators.fanout import Measure, fanout_aggregate

    spark = lines.sparkSession
    rows = conditions.select("id", "main_status")

    def delta_of(batch: DataFrame) -> DataFrame:
        return fanout_aggregate(batch, rows, "customer_id", "id", [], ["main_status"], {"_s": Measure("sum", "price")})

    out = paths.output("versions")
    run_available(
        lines.writeStream.option("checkpointLocation", paths.checkpoint()).foreachBatch(
            versioned_merge_sink(out, delta_of, ["main_status"], ["_s"])
        )
    )
    latest = _latest_version(spark, out)
    if latest is None:
        return spark.createDataFrame([], "main_status string, total_price double")
    return latest.select("main_status", F.coalesce(F.col("_s").cast("double"), F.lit(0.0)).alias("total_price"))


def on_time(order_date: str = "order_date", loaded_at: str = "loaded_at", grace_days: int = 3):
    """True when a line arrived before 00:00 of the ``grace_days``-th day after its order date."""
    return F.col(loaded_at) < F.date_add(F.col(order_date), grace_days).cast("timestamp_ntz")


def stream_daily_sales_late_cutoff(lines: DataFrame, paths: StreamPaths, grace_days: int = 3) -> DataFrame:
    """Daily sales of on-time lines, with late lines counted apart and written to a side table."""
    spark = lines.sparkSession
    dated = lines.where(F.col("order_date").isNotNull()).withColumn("_on_time", on_time(grace_days=grace_days))
    agg = dated.groupBy("order_date").agg(
        F.sum(F.when(F.col("_on_time"), F.col("price"))).alias("_p"),
        F.sum(F.when(F.col("_on_time"), F.col("quantity"))).alias("_q"),
        F.count_if(F.col("_on_time")).alias("on_time_lines"),
        F.count_if(~F.col("_on_time")).alias("late_lines"),
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.select(
            "order_date",
            F.coalesce(F.col("_p").cast("double"), F.lit(0.0)).alias("total_price"),
            F.coalesce(F.col("_q"), F.lit(0)).cast("bigint").alias("total_quantity"),
            "on_time_lines",
            "late_lines",
        )

    late = dated.where(~F.col("_on_time")).drop("_on_time")
    run_available(
        late.writeStream.format("parquet")
        .option("path", paths.output("late_lines"))
        .option("checkpointLocation", paths.checkpoint("late_lines"))
        .outputMode("append")
    )
    out = paths.output()
    run_available(
        agg.writeStream.outputMode("complete").option("checkpointLocation", paths.checkpoint()).foreachBatch(overwrite_sink(out, finish))
    )
    return _read_or_empty(
        spark, out, "order_date date, total_price double, total_quantity bigint, on_time_lines bigint, late_lines bigint"
    )


LINE_IDENTITY = ["customer_id", "order_id", "product_id", "quantity", "price", "order_date"]
LINE_LOG = (
    "customer_id bigint, order_id bigint, product_id bigint, quantity int, price decimal(12,2), order_date date, "
    "first_loaded_at timestamp_ntz, copies bigint"
)


def new_lines_sink(log: str, orders: str):
    """foreachBatch sink that logs each batch's distinct lines, and appends those to ``orders`` that no earlier batch had.

    The log is what is known of earlier lines, so it outlasts restarts. A
    retried batch rewrites its own folders.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = batch.groupBy(*LINE_IDENTITY).agg(F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("copies"))
        own = os.path.join(log, f"_batch={batch_id}")
        counted.write.mode("overwrite").parquet(own)
        logged = spark.read.schema(f"{LINE_LOG}, _batch bigint").parquet(log)
        new, earlier = spark.read.schema(LINE_LOG).parquet(own).alias("new"), logged.where(F.col("_batch") < batch_id).alias("earlier")
        if batch_id > 0:
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in LINE_IDENTITY]
            new = new.join(earlier, reduce(Column.__and__, same), "left_anti")
        first = new.select(*LINE_IDENTITY, F.col("first_loaded_at").alias("loaded_at"))
        first.write.mode("overwrite").parquet(os.path.join(orders, f"_batch={batch_id}"))

    return sink


def stream_orders_dedup(lines: DataFrame, paths: StreamPaths) -> DataFrame:
    """Distinct sales lines with their first arrival and number of copies.

    Each line is appended to the orders table the first time it is seen, and
    counted in a log of every batch's distinct lines. Lines are the same when
    equal in the six identity columns, nulls matching nulls.
    """
    spark, log = lines.sparkSession, paths.output("line_log")
    run_available(lines.writeStream.option("checkpointLocation", paths.checkpoint()).foreachBatch(new_lines_sink(log, paths.output("orders"))))
    logged = _read_or_empty(spark, log, LINE_LOG)
    return logged.groupBy(*LINE_IDENTITY).agg(F.min("first_loaded_at").alias("first_loaded_at"), F.sum("copies").alias("copies"))


def stream_hourly_arrivals(lines: DataFrame, paths: StreamPaths) -> DataFrame:
    """Lines and price total per one-hour tumbling window of arrival time.

    The state holds one row per hour that has seen a line, so it stays small.
    """
    spark = lines.sparkSession
    agg = lines.groupBy(F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("_p")
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.select(
            F.col("w.start").alias("window_start"), "lines", F.coalesce(F.col("_p").cast("double"), F.lit(0.0)).alias("total_price")
        )

    out = paths.output()
    run_available(
        agg.writeStream.outputMode("complete").option("checkpointLocation", paths.checkpoint()).foreachBatch(overwrite_sink(out, finish))
    )
    return _read_or_empty(spark, out, "window_start timestamp_ntz, lines bigint, total_price double")


def stream_customer_upsert(feed: DataFrame, overrides: DataFrame, paths: StreamPaths) -> DataFrame:
    """Merge streamed feed records into the current customer table by id, newest record winning.

    The state holds the newest record per id, so a record arriving after a
    newer one never replaces it. Changed ids are logged; the table is the
    newest log entry per id, with city overrides applied on read.
    """
    spark = feed.sparkSession
    flat = flatten_user_feed(feed)
    others = [c for c in CUSTOMER_COLUMNS if c != "id"] + ["fetched_at"]
    agg = flat.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(F.struct(*others), F.col("fetched_at")).alias("r"))
    log = paths.output("customer_log")
    run_available(
        agg.select("id", "r.*").writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint()).foreachBatch(
            update_log_sink(log)
        )
    )
    schema = ", ".join(f"{c} {'bigint' if c == 'id' else 'string'}" for c in CUSTOMER_COLUMNS) + ", fetched_at timestamp_ntz"
    current = read_update_log(spark, log, ["id"], schema)
    return apply_city_overrides(current, overrides).select(*CUSTOMER_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _reference_sql() -> dict[str, str]:
    on_time_sql = "loaded_at < CAST(order_date + INTERVAL 3 DAY AS TIMESTAMP)"
    return {
        "stream_daily_sales_late_cutoff": f"""
            SELECT order_date,
                   CAST(coalesce(sum(price) FILTER (WHERE {on_time_sql}), 0) AS DOUBLE) AS total_price,
                   CAST(coalesce(sum(quantity) FILTER (WHERE {on_time_sql}), 0) AS BIGINT) AS total_quantity,
                   count(*) FILTER (WHERE {on_time_sql}) AS on_time_lines,
                   count(*) FILTER (WHERE NOT ({on_time_sql})) AS late_lines
            FROM purchase_lines WHERE order_date IS NOT NULL GROUP BY order_date""",
        "stream_orders_dedup": """
            SELECT customer_id, order_id, product_id, quantity, price, order_date,
                   min(loaded_at) AS first_loaded_at, count(*) AS copies
            FROM purchase_lines GROUP BY customer_id, order_id, product_id, quantity, price, order_date""",
        "stream_hourly_arrivals": """
            SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS lines,
                   CAST(coalesce(sum(price), 0) AS DOUBLE) AS total_price
            FROM purchase_lines GROUP BY 1""",
    }


# Reference SQL (DuckDB over the input tables): each stream's final table.
STREAM_REFERENCE_SQL: dict[str, str] = _reference_sql()
