"""Bounded random samples for fitting small models on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` rows, never more, chosen by a hash of ``key``; the same ones on every run over the same rows."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).limit(size)


def collect_sample_of_each(rows: DataFrame, size: int, group: str) -> list[Row]:
    """About ``size`` rows of each value of ``group``, or all if it has fewer, chosen by a hash of the whole row."""
    shares = rows.groupBy(group).agg(F.least(F.lit(1.0), F.lit(size) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(F.lit("sample"), *rows.columns), F.lit(1 << 30))
    return rows.join(F.broadcast(shares), group).where(place < F.col("_share") * (1 << 30)).select(*rows.columns).collect()
