"""Draw the documents that resemble a target collection, by importance resampling.

Words are counted in hashed buckets, once over all documents and once over the
target. The gain of a bucket is how much more often its words stand in the
target, and a document weighs the mean gain of its words. Noise that depends
on nothing but a document's id is added to the weights, so that taking the
highest scores draws documents without replacement, likelier the more they weigh.

The scores are ranked by sorting with regular sampling. Every task sorts its
run of rows and gives keys at regular distances. Splitters taken at regular
distances from those cut all runs into segments of about equal size, each
segment is sorted by itself, and the sizes of the segments before it turn places
in a segment into ranks. Equal scores don't gather in one task, as a key ends
with the number of its row.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .scratch import Scratch
from .terms import LETTERS_AND_DIGITS, text_bytes, word_lists

BUCKETS = 10_000

# Rows that one task ranks at most, on average, and keys that a run gives per segment.
SEGMENT_ROWS = 1 << 20
KEYS_PER_SEGMENT = 16


def _buckets_of(text: bytes | None) -> Iterator[np.ndarray]:
    for words in word_lists(text, LETTERS_AND_DIGITS):
        yield np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of the column ``text`` fall into each bucket."""

    def count(batches):
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                for found in _buckets_of(text):
                    np.add.at(counts, found, 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "words"])

    rows = texts.select("text").mapInArrow(count, "bucket bigint, words bigint").groupBy("bucket").agg(F.sum("words")).collect()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, words in rows:
        counts[bucket] = words
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often a bucket occurs in the target, each count raised by one."""
    odds = (target + 1.0) * (source.sum() + float(BUCKETS)) / ((source + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (words) and ``weight``, the mean gain of the words, rounded down; 0 without words."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def add_up(batches):
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column("text")):
                words = total = 0
                for found in _buckets_of(text):
                    words += len(found)
                    total += int(shared.value[found].sum())
                rows.append((words, total // words if words else 0))
            words, weights = zip(*rows) if rows else ((), ())
            yield pa.record_batch([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_features", "weight"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(add_up, f"doc_id {ids}, n_features bigint, weight bigint")


def _noise(seed: int) -> Column:
    """A Gumbel-distributed number in thousandths, from a digest of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


ORDER = ["below", "doc_id", "row"]


def _keys(batch: pa.RecordBatch) -> list[tuple]:
    """Keys that compare like the columns in ORDER, missing ids first."""
    below, ids, rows = (batch.column(c).to_pylist() for c in ORDER)
    return [(b, () if i is None else (i,), r) for b, i, r in zip(below, ids, rows)]


def rank_rows(rows: DataFrame, first: int, total: int, scratch: Scratch) -> DataFrame:
    """``rows`` with their ``rank`` in ORDER, from 1; null beyond ``first``. ``total`` is their number."""
    segments = max(shuffle_partitions(rows.sparkSession), total // SEGMENT_ROWS)
    distance = max(1, total // (segments * KEYS_PER_SEGMENT))
    runs = rows.sortWithinPartitions(*ORDER)

    def regular_keys(batches):
        # Runs begin at different places, so that runs shorter than the distance are heard too.
        at = int(distance * (TaskContext.get().partitionId() * 0.618034 % 1))
        for batch in batches:
            picked = batch.take(pa.array(range(at, batch.num_rows, distance), pa.int64()))
            at += picked.num_rows * distance - batch.num_rows
            yield picked.select(ORDER)

    picked = runs.mapInArrow(regular_keys, runs.select(*ORDER).schema).toArrow()
    keys = sorted(key for batch in picked.to_batches() for key in _keys(batch))
    splitters = sorted({keys[k * len(keys) // segments] for k in range(1, segments)}) if keys else []
    shared = rows.sparkSession.sparkContext.broadcast(splitters)

    def cut(batches):
        for batch in batches:
            keys, segment = _keys(batch), np.zeros(batch.num_rows, dtype=np.int64)
            passed = bisect_left(shared.value, keys[0]) if keys else 0
            segment += passed
            while keys and passed < len(shared.value) and shared.value[passed] <= keys[-1]:
                segment[bisect_left(keys, shared.value[passed]) :] += 1
                passed += 1
            yield pa.record_batch([*batch.columns, pa.array(segment)], [*batch.schema.names, "segment"])

    dealt = scratch.save(runs.mapInArrow(cut, runs.withColumn("segment", F.lit(0).cast("bigint")).schema))
    before, offsets = 0, []
    for segment, size in sorted(dealt.groupBy("segment").count().collect()):
        offsets.append((segment, before))
        before += size
    needed = F.broadcast(rows.sparkSession.createDataFrame([o for o in offsets if o[1] < first], "segment bigint, before bigint"))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*ORDER))
    ranked = dealt.join(needed, "segment").withColumn("rank", F.col("before") + place)
    rest = dealt.join(needed, "segment", "left_anti").withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.select(*rows.columns, F.when(F.col("rank") <= first, F.col("rank")).alias("rank")).union(rest.select(*rows.columns, "rank"))


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the texts of ``target``.

    Reads ``doc_id`` and ``text`` of the documents and ``text`` of the target.
    Only documents of ``least_words`` words or more can be drawn. Words are runs
    of letters, digits and characters beyond ASCII; A-Z count as a-z. Null and
    wordless texts have none and weigh 0. Repeated rows each count and can each
    be drawn; a missing id is taken for an empty one.

    Returns, per row: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``, from 1 for the highest score, equal ones by id; null if not drawn.
    """
    scratch = Scratch(documents.sparkSession)
    weighed = weigh(documents, bucket_gains(bucket_counts(documents), bucket_counts(target)))
    scored = scratch.save(
        weighed.withColumn("score", F.col("weight") + _noise(seed)).withColumn("below", -F.col("score")).withColumn("row", F.monotonically_increasing_id())
    )
    large = F.col("n_features") >= least_words
    total = scored.where(large).count()
    ranked = rank_rows(scored.where(large), percent * total // 100, total, scratch)
    returned = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*returned, "rank").union(scored.where(~large).select(*returned, F.lit(None).cast("bigint")))
