"""Delivered sales files, each taken whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import SALES_CSV_COLUMNS
from ..session import shuffle_partitions
from .csv_lines import classify_csv_lines, content_lines


def delivered_lines(files: DataFrame) -> DataFrame:
    """Every line of the deliveries, parsed and classified. Whole files are dealt evenly first, as parsing is most of the work."""
    dealt = files.select("file_id", "file_name", "content").repartition(shuffle_partitions(files.sparkSession), "file_id")
    return classify_csv_lines(content_lines(dealt)).drop("line")


def judge_deliveries(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per delivery, whether it is accepted, what was wrong first, and whether it is the current one of its name.

    One rejected line refuses the delivery. The accepted delivery that landed
    last is current, so a refused one never replaces it. A file without content
    is accepted with no lines. ``lines`` are the :func:`delivered_lines`, if they are there already.
    """
    rejected = F.col("status") == "rejected"
    judged = (delivered_lines(files) if lines is None else lines).groupBy("file_id").agg(
        F.count_if(F.col("status") == "kept").alias("kept_lines"),
        F.min(F.when(rejected, F.struct("line_no", "reason"))).alias("bad"),
    )
    landed = F.struct("landed_at", "file_id")
    deliveries = files.select("file_id", "file_name", landed.alias("landed")).join(judged, "file_id", "left")
    newest = deliveries.where("bad is null").groupBy(F.col("file_name").alias("name")).agg(F.max("landed").alias("newest"))
    return deliveries.join(newest, F.col("file_name").eqNullSafe(F.col("name")), "left").select(
        "file_id", "file_name", F.col("bad").isNull().alias("accepted"), F.coalesce("kept_lines", F.lit(0)).cast("long").alias("kept_lines"),
        F.col("bad.line_no").alias("first_bad_line"), F.col("bad.reason").alias("reason"),
        (F.col("bad").isNull() & F.col("landed").eqNullSafe(F.col("newest"))).alias("is_current"),
    )


def current_sales(files: DataFrame, judged: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """The sales lines of current deliveries, repeats included. ``lines`` are as for :func:`judge_deliveries`."""
    current = judged.where("is_current").select("file_id")
    lines = delivered_lines(files.join(current, "file_id", "left_semi")) if lines is None else lines.join(current, "file_id", "left_semi")
    return lines.where("status = 'kept'").select("file_id", "file_name", "line_no", *SALES_CSV_COLUMNS)
