"""Exact quantiles by linear interpolation, computed without gathering a column in one task.

The input is a table of weighted distinct values per group (for instance one
group per column of a wide table). The quantile at probability p is the
value at 0-based position (n - 1)·p of the sorted multiset, interpolated
between the two neighbouring order statistics.

Positions need a running sum of weights in value order. A single ordered
window over a group would hold all of its distinct values in one task, so
the values are range-partitioned by group and value. Each partition's total
gives the position at which the next one starts, and the running sum inside
a partition is an ordered window of its own. Parallelism thus follows the
number of partitions, however many values a group has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import land


def weighted_positions(values: DataFrame, group: str, value: str, weight: str, partitions: int | None = None) -> DataFrame:
    """``values`` with the range partition and the [pos_start, pos_end) position range each value occupies.

    Returns (group, bucket, value, weight, pos_start, pos_end).
    """
    order = [F.col(group), F.col(value)]
    ranged = values.select(group, value, weight)
    ranged = ranged.repartitionByRange(partitions, *order) if partitions else ranged.repartitionByRange(*order)
    tagged = land(ranged.withColumn("bucket", F.spark_partition_id()))
    totals = tagged.groupBy(group, "bucket").agg(F.sum(weight).alias("_bw"))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "bucket", F.coalesce(F.sum("_bw").over(earlier), F.lit(0)).alias("_offset"))
    upto = F.sum(weight).over(Window.partitionBy(group, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return tagged.join(offsets, [group, "bucket"]).select(
        group, "bucket", value, weight, (F.col("_offset") + upto - F.col(weight)).alias("pos_start"), (F.col("_offset") + upto).alias("pos_end")
    )


def weighted_quantiles(
    values: DataFrame,
    group: str,
    value: str,
    weight: str,
    probs: Sequence[float],
    buckets: int | None = None,
) -> DataFrame:
    """Exact interpolated quantiles per group: (group, p, quantile).

    ``values`` holds distinct (group, value) pairs with a positive integer
    weight. Groups with total weight 0 give no rows. ``buckets`` sets the
    number of range partitions; by default it is the session's.
    """
    ranked = land(weighted_positions(values, group, value, weight, buckets))
    totals = values.groupBy(group).agg(F.sum(weight).alias("_n"))
    targets = totals.select(
        group,
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
        "_n",
    ).select(
        group,
        "p",
        ((F.col("_n") - 1) * F.col("p")).alias("_pos"),
    ).select(group, "p", "_pos", F.floor("_pos").alias("_lo"), F.ceil("_pos").alias("_hi"))
    # Bucket ranges: at most `buckets` rows per group.
    ranges = ranked.groupBy(group, "bucket").agg(F.min("pos_start").alias("_bs"), F.max("pos_end").alias("_be"))

    def value_at(pos_col: str, name: str) -> DataFrame:
        t = targets.select(group, "p", F.col(pos_col).alias("_at"))
        tb = t.join(ranges, (t[group] == ranges[group]) & (F.col("_at") >= F.col("_bs")) & (F.col("_at") < F.col("_be"))).select(
            t[group].alias(group), "p", "_at", "bucket"
        )
        hit = tb.join(ranked, [group, "bucket"]).where((F.col("_at") >= F.col("pos_start")) & (F.col("_at") < F.col("pos_end")))
        return hit.select(group, "p", F.col(value).alias(name))

    lo = value_at("_lo", "_vlo")
    hi = value_at("_hi", "_vhi")
    return (
        targets.join(lo, [group, "p"])
        .join(hi, [group, "p"])
        .select(group, "p", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.col("_lo"))).alias("quantile"))
    )


BINS = 1024


@dataclass
class _Range:
    """Values of ``column`` from ``low`` to ``high``; ``before`` rows are smaller, and ``positions`` are looked for."""

    column: str
    low: float
    high: float
    before: int
    positions: list[int]


def values_at(rows: DataFrame, weight: str, ranges: list[tuple[str, float, float, list[int]]]) -> dict[tuple[str, int], float]:
    """The values at given positions of several columns in ascending order, without moving any value.

    ``ranges`` has, per column, its least and greatest value and the positions,
    from 0; a row stands for ``weight`` equal ones. Each pass over the rows cuts
    every range that holds a position into BINS and counts those; the bins that
    hold positions are the next ranges. Only the counts are shuffled, and few
    passes are needed: the ranges shrink by a factor of BINS or more each time.
    """
    found: dict[tuple[str, int], float] = {}
    left = [_Range(column, low, high, 0, positions) for column, low, high, positions in ranges]
    while left:
        for r in left:
            if r.low == r.high:
                found |= {(r.column, p): r.low for p in r.positions}
        left = [r for r in left if r.low < r.high]
        if not left:
            break
        entries = []
        for k, r in enumerate(left):
            value = F.col(r.column).cast("double")
            bin_ = F.least(F.floor((value - r.low) / (r.high - r.low) * BINS), F.lit(BINS - 1))
            entries.append(F.when(value.between(r.low, r.high), F.struct(F.lit(k).alias("range"), bin_.alias("bin"), value.alias("value"))))
        counted = rows.select(weight, F.explode(F.array_compact(F.array(*entries))).alias("_e")).groupBy("_e.range", "_e.bin").agg(
            F.sum(weight).alias("n"), F.min("_e.value").alias("low"), F.max("_e.value").alias("high")
        )
        narrower = []
        passed = [r.before for r in left]
        for row in sorted(counted.collect(), key=lambda row: (row["range"], row["bin"])):
            source, before = left[row["range"]], passed[row["range"]]
            passed[row["range"]] += row["n"]
            inside = [p for p in source.positions if before <= p < before + row["n"]]
            if inside:
                narrower.append(_Range(source.column, row["low"], row["high"], before, inside))
        left = narrower
    return found


def describe_columns(rows: DataFrame, columns: Sequence[str], weight: str, probs: Sequence[float]) -> dict[str, dict[str, float | int]]:
    """Count, mean, sample deviation, extremes and interpolated quantiles of each column's non-null values.

    Returns ``count``, ``mean``, ``std``, ``min``, ``max`` and one entry per
    probability; columns without values have a count of 0 and nothing else.
    """
    value = {c: F.col(c).cast("double") for c in columns}
    one = rows.agg(
        *[
            total.alias(f"{name}{k}")
            for k, c in enumerate(columns)
            for name, total in {
                "n": F.sum(F.when(value[c].isNotNull(), F.col(weight))), "s": F.sum(value[c] * F.col(weight)), "lo": F.min(value[c]), "hi": F.max(value[c])
            }.items()
        ]
    ).first()
    known = {c: {"count": int(one[f"n{k}"]), "mean": one[f"s{k}"] / int(one[f"n{k}"]), "min": one[f"lo{k}"], "max": one[f"hi{k}"]} for k, c in enumerate(columns) if one[f"n{k}"]}
    if known:
        squares = rows.agg(*[F.sum((value[c] - k["mean"]) ** 2 * F.col(weight)) for c, k in known.items()]).first()
        for square, k in zip(squares, known.values()):
            k["std"] = math.sqrt(square / (k["count"] - 1)) if k["count"] > 1 else None

    place = {(c, p): (k["count"] - 1) * p for c, k in known.items() for p in probs}
    wanted = {c: sorted({f(place[c, p]) for p in probs for f in (math.floor, math.ceil)}) for c in known}
    found = values_at(rows, weight, [(c, k["min"], k["max"], wanted[c]) for c, k in known.items()])
    for (c, p), at in place.items():
        low, high = found[c, math.floor(at)], found[c, math.ceil(at)]
        known[c][p] = low + (high - low) * (at - math.floor(at))
    return {c: known.get(c, {"count": 0}) for c in columns}
