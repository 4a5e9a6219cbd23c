"""Joins that stay balanced when one key holds a large share of the rows.

Sales lines are heavily skewed by customer: a single customer may hold a third
of all lines. A plain hash join on the customer key then sends that third to
one task. ``salted_join`` spreads the lines of hot keys over several salts and
replicates only the matching rows of the other side, so the work of a hot key
is split over many tasks. Hot keys are found from a per-key row count that the
caller already has (or that is a cheap, map-side combined aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import land, shuffle_partitions

MOST_BROADCAST = 32 << 20  # bytes
ROW_BYTES = 64  # what a broadcast row takes beside its values


def broadcast_if_small(values: DataFrame) -> DataFrame:
    """``values``, landed and counted: broadcast to a join below MOST_BROADCAST, else left to a shuffled join.

    For what is left of a large table, such as the few values that break a
    rule. Spark expects as many as went in, and shuffles all rows that meet them.
    """
    values = land(values)
    text = F.concat_ws("", *[F.col(c).cast("string") for c in values.columns])
    size = values.agg(F.sum(F.octet_length(text) + F.lit(ROW_BYTES))).first()[0] or 0
    return F.broadcast(values) if size <= MOST_BROADCAST else values


def hot_keys(key_counts: DataFrame, key: str, count_col: str, partitions: int) -> DataFrame:
    """Keys with more rows than an average partition, and the number of salts each should get.

    ``key_counts`` has one row per key and its row count. A hot key gets about
    one salt per average partition's worth of its rows, at most ``partitions``.
    Fewer than ``partitions`` keys can hold that much, which bounds the result.
    """
    total = key_counts.select(F.sum(count_col)).scalar()
    per_partition = F.greatest(total / F.lit(partitions), F.lit(1.0))
    return key_counts.where(F.col(count_col) > per_partition).select(
        F.col(key).alias("_hot_key"), F.least(F.lit(partitions), F.ceil(F.col(count_col) / per_partition)).cast("int").alias("_salts")
    )


def with_salt(rows: DataFrame, key: str, hot: DataFrame, salt_columns: list[str] | None = None) -> DataFrame:
    """``rows`` with a last column ``_salt`` that splits those of each hot key by a hash of ``salt_columns`` (default: all)."""
    salt_src = [F.col(c) for c in (salt_columns or rows.columns)]
    return (
        rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*salt_src), F.col("_salts")).cast("int")))
        .drop("_hot_key", "_salts")
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    hot: DataFrame,
    how: str = "inner",
    salt_columns: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``big_key = small_key``, splitting hot keys.

    ``hot`` comes from :func:`hot_keys` and is broadcast; its size is bounded
    by construction. A row of ``big`` with a hot key gets a salt from a hash of
    ``salt_columns`` (all of its columns by default), which is deterministic, so
    a retried task rebuilds the same split. Rows of ``small`` with a hot key are
    repeated once per salt. ``how`` may be ``inner``, ``left`` or ``left_semi``.
    The result has the columns of ``big`` followed by those of ``small`` except
    ``small_key`` (only ``big``'s for a semi join). With ``partitions`` the rows
    are dealt into just so many, and the salt stays as the last column, ``_salt``:
    grouping by it and the key needs no other shuffle.
    """
    hot_b = F.broadcast(hot)
    big_s = with_salt(big, big_key, hot, salt_columns)
    small_s = (
        small.join(hot_b, F.col(small_key) == F.col("_hot_key"), "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))),
        )
        .drop("_hot_key", "_salts")
    )
    small_cols = [c for c in small.columns if c != small_key]
    if partitions:
        big_s, small_s = big_s.repartition(partitions, big_key, "_salt"), small_s.repartition(partitions, small_key, "_salt")
    b = big_s.alias("_b")
    s = small_s.alias("_s")
    cond = (F.col(f"_b.{big_key}") == F.col(f"_s.{small_key}")) & (F.col("_b._salt") == F.col("_s._salt"))
    joined = b.join(s, cond, how)
    if how == "left_semi":
        small_cols = []
    salt = [F.col("_b._salt")] if partitions else []
    return joined.select(*[F.col(f"_b.{c}") for c in big.columns], *[F.col(f"_s.{c}") for c in small_cols], *salt)


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    key_counts: DataFrame,
    key_col: str,
    count_col: str,
    how: str = "inner",
    salt_columns: list[str] | None = None,
) -> DataFrame:
    """:func:`salted_join` with hot keys taken from ``key_counts`` (one row per key with its row count)."""
    hot = hot_keys(key_counts, key_col, count_col, shuffle_partitions(big.sparkSession))
    return salted_join(big, small, big_key, small_key, hot, how=how, salt_columns=salt_columns)
