"""Audit of archive replicas by hash trees: which records of a WARC file are damaged?

Records are hashed where they are read. Inside an archive, the digests of the
records that begin in one range of offsets are hashed in order, ranges are
hashed into ranges FAN_OUT times as long, and so on up to one root for the
archive. Two replicas exchange roots; only below nodes that differ are the next
digests compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scratch import Scratch

RANGE_BYTES = 1 << 16
FAN_OUT = 16


def hash_records(records: DataFrame) -> DataFrame:
    """Digest and byte range of every record.

    ``records`` has ``archive``, ``record_no`` (its place there) and ``content``,
    a string or bytes; null counts as empty. A record begins where the one
    before it ends. Records of equal place follow by digest, so repeated rows
    give the same ranges on every run. Rows without an archive belong to one
    nameless archive.
    """
    hashed = records.select(
        F.coalesce("archive", F.lit("")).alias("archive"), "record_no",
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("length"), F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit(b"")), 256).alias("digest"),
    )
    before = Window.partitionBy("archive").orderBy("record_no", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def build_tree(records: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Levels of each archive's tree from the records up: ``archive``, ``node``, ``parent`` and ``digest``."""
    leaves = scratch.save(records.withColumn("parent", F.floor(F.col("offset") / RANGE_BYTES)))
    levels, last = [leaves], int(leaves.agg(F.max("parent")).first()[0] or 0)
    order = "offset"
    while True:
        parts = F.array_sort(F.collect_list(F.struct(order, "digest")))
        nodes = levels[-1].groupBy("archive", F.col("parent").alias("node")).agg(F.sha2(F.to_json(parts), 256).alias("digest"))
        levels.append(scratch.save(nodes.withColumn("parent", F.floor(F.col("node") / FAN_OUT))))
        if last == 0:
            return levels
        last, order = last // FAN_OUT, "node"


def _differing(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks, with both sides' digests."""
    a = first.select(*keys, F.col("digest").alias("first_digest"))
    b = second.select(*keys, F.col("digest").alias("second_digest"))
    return a.join(b, keys, "full").where(~F.col("first_digest").eqNullSafe(F.col("second_digest")))


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas of the same archives differ.

    Both have the columns that :func:`hash_records` reads. Returns ``archive``,
    ``offset``, ``length``, ``first_digest``, ``second_digest`` (null where a
    replica has no such record) and ``damage``: ``changed``, ``missing`` (from
    the second) or ``added``. A record of another length moves those behind it
    in its archive, which are then reported too. Equal replicas, and two empty
    tables, give no rows.
    """
    scratch = Scratch(first.sparkSession)
    trees = [build_tree(hash_records(side), scratch) for side in (first, second)]
    height = max(len(t) for t in trees)
    suspects = None
    for level in range(height - 1, 0, -1):
        nodes = []
        for tree in trees:
            # A replica that ends early has a lower tree; its missing upper levels differ anyway.
            rows = tree[level] if level < len(tree) else tree[-1].limit(0)
            nodes.append(rows if suspects is None else rows.join(suspects, (rows.archive == suspects.in_archive) & (rows.parent == suspects.below), "left_semi"))
        suspects = scratch.save(_differing(*nodes, ["archive", "node"]).select(F.col("archive").alias("in_archive"), F.col("node").alias("below")))
    records = [t[0].join(suspects, (t[0].archive == suspects.in_archive) & (t[0].parent == suspects.below), "left_semi") for t in trees]
    damage = F.when(F.col("second_digest").isNull(), "missing").when(F.col("first_digest").isNull(), "added").otherwise("changed")
    return _differing(*records, ["archive", "offset", "length"]).withColumn("damage", damage)
