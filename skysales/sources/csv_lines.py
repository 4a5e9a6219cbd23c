"""Parse landed sales CSV text into typed sales rows, with a quarantine of rejected lines.

Landed files arrive as numbered text lines (file_name, line_no, line). The
rules, applied per line and entirely with built-in column functions:

* drop one leading byte-order mark and one trailing carriage return;
* skip blank lines (empty or white space only) and header lines;
* split on commas; trim spaces around each field; a field wholly in double
  quotes loses them; an empty field is null;
* more than six fields rejects the line (``too_many_fields``); fewer are
  padded with nulls;
* ids must be whole numbers fitting BIGINT, quantity a whole number fitting
  INT, price a decimal with at most two decimals fitting DECIMAL(12,2)
  (otherwise ``bad_number``), and the date a real calendar date written
  yyyy-MM-dd (otherwise ``bad_date``).

Kept and rejected lines come from one classification, so every non-blank,
non-header line lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import SALES_CSV_COLUMNS, SALES_CSV_HEADER

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
TWO_DECIMALS = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _clean_field(f: Column) -> Column:
    t = F.trim(f)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    unquoted = F.when(quoted, F.trim(t.substr(F.lit(2), F.length(t) - 2))).otherwise(t)
    return F.nullif(unquoted, F.lit(""))


def _whole(v: Column, type_name: str) -> Column:
    return F.when(v.rlike(WHOLE_NUMBER), v.try_cast(type_name))


def classify_csv_lines(landing: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a ``status``: kept, rejected, or skipped (blank/header).

    Columns: those of ``landing`` (``line`` and what names it), status, reason, and the six typed fields.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    df = landing.withColumn("_text", text)
    df = df.withColumn("_fields", F.transform(F.split(F.col("_text"), ",", -1), _clean_field))
    raw = {name: F.get(F.col("_fields"), i) for i, name in enumerate(SALES_CSV_COLUMNS)}
    typed = {
        "order_id": _whole(raw["order_id"], "bigint"),
        "customer_id": _whole(raw["customer_id"], "bigint"),
        "product_id": _whole(raw["product_id"], "bigint"),
        "quantity": _whole(raw["quantity"], "int"),
        "price": F.when(raw["price"].rlike(TWO_DECIMALS), raw["price"].try_cast("decimal(12,2)")),
        "order_date": F.when(raw["order_date"].rlike(ISO_DATE), F.try_to_date(raw["order_date"], "yyyy-MM-dd")),
    }
    numeric_bad = F.lit(False)
    for name in SALES_CSV_COLUMNS[:5]:
        numeric_bad = numeric_bad | (raw[name].isNotNull() & typed[name].isNull())
    date_bad = raw["order_date"].isNotNull() & typed["order_date"].isNull()
    skipped = F.col("_text").rlike(r"^\s*$") | (F.col("_text") == F.lit(SALES_CSV_HEADER))
    reason = (
        F.when(skipped, F.lit(None))
        .when(F.size("_fields") > len(SALES_CSV_COLUMNS), F.lit("too_many_fields"))
        .when(numeric_bad, F.lit("bad_number"))
        .when(date_bad, F.lit("bad_date"))
    )
    status = F.when(skipped, F.lit("skipped")).when(reason.isNotNull(), F.lit("rejected")).otherwise(F.lit("kept"))
    return df.select(
        *landing.columns,
        status.alias("status"),
        reason.alias("reason"),
        *[typed[name].alias(name) for name in SALES_CSV_COLUMNS],
    )


def kept_lines(classified: DataFrame) -> DataFrame:
    """Typed sales rows of the kept lines: file_name, line_no and the six fields."""
    return classified.where(F.col("status") == "kept").select("file_name", "line_no", *SALES_CSV_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines, unchanged, with the reason: file_name, line_no, line, reason."""
    return classified.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")


def rejected_by_reason(classified: DataFrame) -> DataFrame:
    """Rejected lines counted per landed file and reason, with the first and last line number.

    A producer that starts writing a broken layout shows up as one file with
    many rejections of one reason. The count is a plain grouped aggregate, so
    each task combines its own lines before the shuffle and one huge file
    costs no more than one partial row per task.
    """
    return (
        rejected_lines(classified)
        .groupBy("file_name", "reason")
        .agg(
            F.count(F.lit(1)).alias("rejected_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def _reference_sql() -> dict[str, str]:
    from ..sqltext import fragment, with_ctes

    parsed = fragment("skysales.sources", "sales_csv_lines")
    cols = ", ".join(SALES_CSV_COLUMNS)
    return {
        "ingest_sales_csv": with_ctes([parsed], f"SELECT file_name, line_no, {cols} FROM csv_classified WHERE status = 'kept'"),
        "quarantine_sales_csv": with_ctes(
            [parsed], "SELECT file_name, line_no, line, reason FROM csv_classified WHERE status = 'rejected'"
        ),
        "quarantine_sales_csv_by_reason": with_ctes(
            [parsed],
            "SELECT file_name, reason, count(*) AS rejected_lines, min(line_no) AS first_line_no, "
            "max(line_no) AS last_line_no FROM csv_classified WHERE status = 'rejected' GROUP BY file_name, reason",
        ),
    }


# Reference SQL (DuckDB over the input tables) for the CSV ingest jobs.
CSV_REFERENCE_SQL: dict[str, str] = _reference_sql()


def content_lines(files: DataFrame) -> DataFrame:
    """Each line of the column ``content`` as ``line`` with its ``line_no`` from 1, beside the other columns."""
    others = [c for c in files.columns if c != "content"]
    lines = files.select(*others, F.posexplode(F.split("content", "\n")).alias("_at", "line"))
    return lines.select(*others, (F.col("_at") + 1).alias("line_no"), "line")


class BadSalesLine(ValueError):
    """A sales file read strictly holds a line that breaks the rules."""


def numbered_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` with its ``file_name`` and its ``line_no`` from 1.

    A large file is read in blocks by many tasks. Lines are counted per block
    first; the lines of the blocks before it tell where a block's numbers begin.
    """
    place = F.monotonically_increasing_id()  # rises by one a line within a block, the same whichever columns are read
    read = spark.read.option("lineSep", "\n").text(path)
    lines = read.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line"), place.alias("_place"))
    blocks = lines.groupBy("file_name", "_block").agg(F.count("*").alias("_lines"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select("file_name", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return lines.join(begins, ["file_name", "_block"]).select("file_name", (F.col("_place") + F.col("_shift")).alias("line_no"), "line")


def read_sales_csv_files(spark: SparkSession, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Sales CSV files as (kept, rejected) lines, by the same rules as landed lines.

    With ``strict``, the first rejected line raises :class:`BadSalesLine` with
    its file and number.
    """
    classified = classify_csv_lines(numbered_file_lines(spark, path))
    rejected = rejected_lines(classified)
    if strict and (bad := rejected.orderBy("file_name", "line_no").first()):
        raise BadSalesLine(f"{bad.file_name}, line {bad.line_no}: {bad.reason}")
    return kept_lines(classified), rejected
