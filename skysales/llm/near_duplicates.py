"""Near-duplicate documents by fast similarity sketches, banding and exact confirmation.

A document's set holds its distinct runs of a few words. Every round of the
sketch throws each element of the set into one of the sketch's bins, and a bin
keeps the smallest value of the first round that reached it; once every bin is
filled, two sketches agree in a bin with a probability equal to the
similarity of the sets, also for sets much smaller than the sketch. Documents
that agree on a whole band of bins fall into one cluster. Clusters are loose:
they bring candidates together, and only links confirmed on the full sets
count. Each distinct set is handled once, however many copies it has.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import hot_keys, salted_join
from ..session import shuffle_partitions
from .components import connected_components
from .key_filter import with_possible_keys
from .scratch import Scratch
from .words import blocks, byte_table, hash_runs, hash_words, mix

NOT_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))

BAND_ROWS = 8
MISSED = 1e-7  # share of pairs right at the threshold that no band brings together

# A block of a cluster is compared in one task. Larger clusters are dealt into
# blocks, and every pair of blocks is compared, so no link is lost.
BLOCK_ELEMENTS = 1_000_000
BLOCK_SETS = 2_000
STRIP = 256  # rows of a comparison that are judged at once


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """The smallest (round, hash) that reached each bin; ``elements`` are distinct hashes, at least one."""
    filled = np.full(bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    at_once = max(1, math.ceil(6 * bins / len(elements)))
    for first in range(0, bins, at_once):
        rounds = np.arange(first, min(bins, first + at_once), dtype=np.uint64)
        thrown = mix(elements[None, :] ^ mix(rounds + np.uint64(1))[:, None])
        into = (((thrown >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(filled, into.ravel(), ((rounds << np.uint64(32))[:, None] | (thrown & np.uint64(0xFFFFFFFF))).ravel())
        if filled.max() != np.iinfo(np.uint64).max:
            return filled
    # Bins that no round reached take the smallest hash of a round of their own.
    for b in np.flatnonzero(filled == np.iinfo(np.uint64).max):
        filled[b] = np.uint64((bins + int(b)) << 32) | (mix(elements ^ mix(np.uint64([bins + int(b) + 1]))) >> np.uint64(32)).min()
    return filled


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``words`` words as sorted hashes; all words as one run if there are fewer."""
    for block in blocks(texts):
        found = hash_words(block, NOT_SPACE)
        runs = hash_runs(found.hashes, words)
        for begin, end in zip(found.of_text[:-1].tolist(), found.of_text[1:].tolist()):
            if end - begin >= words:
                yield np.unique(runs[begin : end - words + 1])
            else:
                yield hash_runs(found.hashes[begin:end], end - begin) if end > begin else runs[:0]


def _set_key(elements: np.ndarray) -> bytes | None:
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest() if len(elements) else None


def _sketches(documents: DataFrame, words: int, percent: int) -> DataFrame:
    bands = band_count(percent)
    weights = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    places = mix(np.arange(bands, dtype=np.uint64) + np.uint64(99))

    def run(batches):
        for batch in batches:
            sizes, keys, found = [], [], []
            for elements in shingle_sets(batch.column(1), words):
                sizes.append(len(elements))
                keys.append(_set_key(elements))
                rows = sketch(elements, bands * BAND_ROWS).reshape(bands, BAND_ROWS) if len(elements) else None
                found.append([] if rows is None else mix((rows * weights).sum(1) ^ places).view(np.int64))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _cluster_edges(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Every set linked to the first set that shares a band with it."""
    bands = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = scratch.save(
        bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    )
    hot = hot_keys(shared, "band", "n", shuffle_partitions(sets.sparkSession))
    # Most bands belong to one set alone, and go before anything is shuffled for the join.
    return salted_join(with_possible_keys(bands, "band", shared), shared.select("band", "first"), "band", "band", hot).where("doc_id > first").select("doc_id", "first").distinct()


def links_within(keys: list[int], sets: list[np.ndarray], side: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links between sets with ``100 * |A & B| >= percent * |A | B|``, reduced to one per set that is not the first of its group.

    With ``side`` given, only sets of different sides are compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    several = counts[column] > 1  # an element of one set alone is in no intersection
    owner, column = owner[several], (np.cumsum(counts > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), dtype=np.float32)
    width = 2048
    # From the diagonal on and by strips: whole matrices of products and sums would take several times the memory.
    strips = [(slice(a, a + STRIP), slice(a, n)) for a in range(0, n, STRIP)]
    total = int(column[-1]) + 1 if len(column) else 0
    cuts = np.searchsorted(column, np.arange(0, total + width, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        has = np.zeros((n, min(width, total - k * width)), dtype=np.float32)
        has[owner[a:b], column[a:b] - k * width] = 1
        for part, rest in strips:
            shared[part, rest] += has[part] @ has[rest].T
    linked = np.zeros((n, n), dtype=bool)
    for part, rest in strips:
        both = shared[part, rest]
        linked[part, rest] = 100.0 * both >= percent * (sizes[part, None] + sizes[None, rest] - both)
    del shared
    linked |= linked.T
    if side is not None:
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, True)
    first = np.arange(n)
    while True:
        least = np.array([first[row].min() for row in linked])
        least = least[least]
        if (least == first).all():
            return [(keys[i], keys[j]) for i, j in enumerate(first.tolist()) if i != j]
        first = least


def _confirmed_links(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between sets of one cluster. ``members``: doc_id, set_key, cluster, n_blocks."""

    def elements(batches):
        for batch in batches:
            keep, found = [], []
            for row, (have, want) in enumerate(zip(shingle_sets(batch.column("text"), words), batch.column("set_key").to_pylist())):
                if _set_key(have) == want:
                    keep.append(row)
                    found.append(have.tobytes())
            kept = batch.select(["doc_id", "cluster", "n_blocks"]).take(pa.array(keep, pa.int64()))
            yield pa.record_batch([*kept.columns, pa.array(found, pa.large_binary()).cast(pa.binary())], ["doc_id", "cluster", "n_blocks", "elements"])

    def link(table: pa.Table) -> pa.Table:
        rows = {d: (np.frombuffer(e, np.uint64), b) for d, e, b in zip(*(table.column(c).to_pylist() for c in ("doc_id", "elements", "block")))}
        keys = sorted(rows)
        side = np.array([rows[k][1] for k in keys])
        crossing = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        found = links_within(keys, [rows[k][0] for k in keys], side if crossing else None, percent) if len(keys) > 1 else []
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    placed = (
        with_possible_keys(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", members)
        .join(members, "doc_id")
        .select("doc_id", "text", "set_key", "cluster", "n_blocks")
        .mapInArrow(elements, "doc_id long, cluster long, n_blocks int, elements binary")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("doc_id", "cluster", "elements", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    return placed.groupBy("cluster", "i", "j").applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word runs are at least ``percent`` per cent alike.

    Reads ``doc_id`` and ``text``. Words are runs of characters other than
    ASCII white space, with A-Z read as a-z. A text of fewer words has all of
    them as its only run; a null or blank text has an empty set and is linked
    with nothing.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest doc_id reachable over links, itself included) and ``kept``, true
    for one document of each component. Repeated rows are answered once each.
    A row without a doc_id takes the component of its copies, and is its own
    (null) and kept if there are none.
    """
    scratch = Scratch(documents.sparkSession)
    partitions = shuffle_partitions(documents.sparkSession)
    all_rows = scratch.save(_sketches(documents, words, percent))
    filled = all_rows.where("set_key is not null")
    copies = scratch.save(
        filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    )
    first = copies.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "set_key", "n_shingles")
    sets = scratch.save(filled.join(first, ["doc_id", "set_key"], "left_semi").select("doc_id", "bands"))
    rows = scratch.save(all_rows.drop("bands"))
    scratch.discard(all_rows)
    edges = scratch.save(_cluster_edges(sets, scratch))
    scratch.discard(sets)
    loose = connected_components(edges, scratch)
    clustered = loose.union(loose.select("component", "component").distinct())
    sizes = first.join(clustered.toDF("doc_id", "cluster"), "doc_id")
    blocks_of = sizes.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_ELEMENTS, F.count("*") / BLOCK_SETS)).cast("int").alias("n_blocks")
    )
    members = scratch.save(sizes.join(blocks_of, "cluster").select("doc_id", "set_key", "cluster", "n_blocks"))
    joined = connected_components(_confirmed_links(documents, members, words, percent), scratch)
    component = copies.join(joined.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"), "copies"
    )
    hot = hot_keys(copies, "set_key", "copies", partitions)
    found = salted_join(
        rows, component.select("set_key", "component_id"), "set_key", "set_key", hot, how="left", salt_columns=["doc_id"]
    )
    component_id = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return scratch.finish(
        found.select("doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents``, all columns, without those that :func:`near_duplicates` does not keep."""
    # Stored first, so that Spark knows how few ids go and needn't shuffle the texts for them.
    gone = Scratch(documents.sparkSession).save(near_duplicates(documents, words, percent).where("not kept").select("doc_id").distinct())
    return documents.alias("d").join(gone.alias("g"), F.col("d.doc_id") == F.col("g.doc_id"), "left_anti")
