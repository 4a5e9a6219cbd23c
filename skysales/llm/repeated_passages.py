"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash is
the largest for some bytes on either side. Where a chunk ends thus depends on
the bytes near it alone: an insertion moves no border beyond its own
surroundings, and a shared passage is cut alike in every document. Chunks are
compared by digest, and the document with the smallest id keeps each. Runs of
chunks that earlier documents hold are the candidates. The bytes around a run
are then compared with those around its chunks in the earlier document, which
gives the edges of the passage, and only its whole length is held against the
minimum.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import hot_keys, salted_join
from ..session import shuffle_partitions
from .key_filter import with_possible_keys
from .scratch import Scratch
from .words import blocks, cut_spans, hash_spans, mix

REACH = 24  # a chunk is longer than this, and about twice as long on average
GEAR_BYTES = 16

# A border depends on fewer bytes than these on either side. If a text equals an earlier one for a whole chunk and so
# many bytes more, the chunk is a repeat itself, so no edge lies further out.
MARGIN = 64

LEAST_WORDS = 16

# Thai, Lao, Burmese, Khmer, kana and Chinese characters stand without spaces; two count as a word.
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")
# Other text without spaces, such as code or addresses, counts as a word for so many characters.
LONG_WORD = 10

DOC = "struct<doc_id:bigint,version:bigint>"
_PASSAGE = pa.schema([
    ("doc", pa.struct([("doc_id", pa.int64()), ("version", pa.int64())])), ("start", pa.int64()), ("end", pa.int64()),
    ("words", pa.int64()), ("earlier_doc_ids", pa.list_(pa.int64())),
])

_GEAR = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash at each byte over the GEAR_BYTES bytes up to it; every byte's share moves up four bits a step."""
    total, span = _GEAR[data], 1
    while span < GEAR_BYTES:
        moved = total.copy()
        moved[span:] += total[:-span] << np.uint64(4 * span) if len(total) > span else 0
        total, span = moved, span * 2
    return mix(total)


def _largest_around(values: np.ndarray, reach: int) -> np.ndarray:
    """The largest value within ``reach`` places on either side of each."""
    padded = np.concatenate([np.zeros(reach, values.dtype), values, np.zeros(reach, values.dtype)])
    width, span = 2 * reach + 1, 1
    while span * 2 <= width:
        padded = np.maximum(padded[: len(padded) - span], padded[span:])
        span *= 2
    return np.maximum(padded[: len(values)], padded[width - span : width - span + len(values)])


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of a text's chunks, none inside a character, the last being the text's length."""
    hashes = gear_hashes(data)
    ends = np.flatnonzero(hashes == _largest_around(hashes, REACH)) + 1
    ends = ends[(ends > REACH) & (ends < len(data) - REACH)]
    for _ in range(3):
        ends = ends + ((data[ends] & 0xC0) == 0x80)
    return np.append(np.unique(ends), len(data))


def count_words(text: str) -> int:
    spaced, unspaced = _UNSPACED.subn(" ", text)
    return max(len(spaced.split()) + unspaced // 2, len(text) // LONG_WORD)


def _rows(documents: DataFrame) -> DataFrame:
    """Texts with their ids; ``version`` tells texts with equal ids apart."""
    rows = documents.where("doc_id is not null and text is not null")
    return rows.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version")).alias("doc"), "text")


def _chunks(documents: DataFrame) -> DataFrame:
    """Each chunk with its place, and in ``before`` and ``after`` the sizes of its neighbours."""

    def run(batches):
        for batch in batches:
            docs = batch.column(0)
            for block in blocks(batch.column(1)):
                borders = [(a, b) for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()) if b > a]
                if not borders:
                    continue
                ends = np.concatenate([chunk_ends(block.data[a:b]) + a for a, b in borders])
                starts = np.concatenate([[0], ends[:-1]])
                rows = np.searchsorted(block.offsets, starts, side="right") - 1
                sizes, same = ends - starts, rows[1:] == rows[:-1]
                columns = [
                    docs.take(pa.array(block.first + rows)),
                    (starts - block.offsets[rows]).astype(np.int64),
                    (ends - block.offsets[rows]).astype(np.int64),
                    np.concatenate([[0], sizes[:-1] * same]).astype(np.int32),
                    np.concatenate([sizes[1:] * same, [0]]).astype(np.int32),
                    hash_spans(block.data, starts, ends).view(np.int64),
                ]
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc", "start", "end", "before", "after", "digest"])

    return _rows(documents).mapInArrow(run, f"doc {DOC}, start long, end long, before int, after int, digest long")


def _surroundings(documents: DataFrame, places: DataFrame) -> DataFrame:
    """``size`` bytes up to each ``place`` (doc, at, onward), or from it on if ``onward``. Each text moves once at most."""
    of_text = places.groupBy("place.doc").agg(F.collect_list(F.struct("place.at", "place.onward", "size")).alias("wanted"))

    def piece(data, w):
        begin = F.when(w["onward"], w["at"]).otherwise(F.greatest(w["at"] - w["size"], F.lit(0)))
        size = F.when(w["onward"], w["size"]).otherwise(w["at"] - begin)
        return F.struct(w["at"].alias("at"), w["onward"].alias("onward"), F.substring(data, (begin + 1).cast("int"), size.cast("int")).alias("bytes"))

    # The outer array has one element, the text's bytes, so that they are made once and not for every place.
    pieces = F.flatten(F.transform(F.array(F.col("text").cast("binary")), lambda data: F.transform("wanted", lambda w: piece(data, w))))
    found = _rows(documents).join(of_text, "doc").select("doc", F.inline(pieces))
    return found.select(F.struct("doc", "at", "onward").alias("place"), "bytes").dropDuplicates(["place"])


def _equal_bytes(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return int(differ[0]) if len(differ) else n


def _letter_before(data: bytes, at: int) -> int:
    """Size of the letter or digit that ends at ``at``, 0 if there is none; only of scripts whose characters have up to two bytes."""
    if at > 0 and data[at - 1] < 0x80:
        return int(data[at - 1 : at].isalnum())
    return 2 if at > 1 and 0xC3 <= data[at - 2] < 0xE0 else 0


def _letter_after(data: bytes, at: int) -> int:
    if at < len(data) and data[at] < 0x80:
        return int(data[at : at + 1].isalnum())
    return 2 if at < len(data) and 0xC3 <= data[at] < 0xE0 else 0


def passage_edges(data: bytes, start: int, end: int, before: bytes, after: bytes) -> tuple[int, int]:
    """The span ``start`` to ``end`` with what is equal around it in the earlier text, without parts of words or characters."""
    start -= _equal_bytes(data[max(0, start - len(before)) : start][::-1], before[::-1])
    end += _equal_bytes(data[end : end + len(after)], after)
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    first, last = start, end
    if _letter_before(data, start):
        while first - start < MARGIN and (size := _letter_after(data, first)):
            first += size
    if _letter_after(data, end):
        while end - last < MARGIN and (size := _letter_before(data, last)):
            last -= size
    # Longer runs of letters are no words, and may be cut anywhere.
    return (first if first - start < MARGIN else start), (last if end - last < MARGIN else end)


def _passages(documents: DataFrame, least_words: int) -> DataFrame:
    """The rows of :func:`repeated_passages`, with ``doc`` (id and version) for ``doc_id``."""
    scratch = Scratch(documents.sparkSession)
    partitions = shuffle_partitions(documents.sparkSession)
    chunks = scratch.save(_chunks(documents))
    # Most chunks stand in one document only. Digests alone tell which, so the places of those are never shuffled.
    shared = scratch.save(
        chunks.groupBy("digest").agg(F.min("doc.doc_id").alias("first"), F.max("doc.doc_id").alias("last")).where("first < last").select("digest")
    )
    several = with_possible_keys(chunks, "digest", shared)
    held = scratch.save(
        several.groupBy("digest").agg(F.min(F.struct("doc", "start", "end")).alias("first"), F.max("doc.doc_id").alias("last"), F.count("*").alias("n"))
        .where("first.doc.doc_id < last")
    )
    hot = hot_keys(held, "digest", "n", partitions)
    repeats = salted_join(several, held.select("digest", "first"), "digest", "digest", hot, salt_columns=["doc"]).where("doc.doc_id > first.doc.doc_id")
    inside = Window.partitionBy("doc").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    runs = repeats.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(inside))
    place = lambda at, onward: F.struct(F.col("first.doc").alias("doc"), F.col(f"first.{at}").alias("at"), F.lit(onward).alias("onward"))
    runs = scratch.save(
        runs.groupBy("doc", "run").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("first.doc.doc_id").alias("holders"),
            F.min_by(F.struct(place("start", False).alias("place"), (F.col("before") + MARGIN).alias("size")), "start").alias("head"),
            F.max_by(F.struct(place("end", True).alias("place"), (F.col("after") + MARGIN).alias("size")), "end").alias("tail"),
        )
    )
    scratch.discard(chunks, shared, held)
    edges = runs.select("doc", "run", F.inline(F.array("head", "tail")))
    places = scratch.save(edges.groupBy("place").agg(F.max("size").alias("size"), F.count("*").alias("n")))
    around = salted_join(edges, _surroundings(documents, places), "place", "place", hot_keys(places, "place", "n", partitions), salt_columns=["doc", "run"])
    around = around.groupBy("doc", "run").agg(
        F.max(F.when(~F.col("place.onward"), F.col("bytes"))).alias("before"), F.max(F.when(F.col("place.onward"), F.col("bytes"))).alias("after")
    )
    candidates = runs.join(around, ["doc", "run"]).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end", "before", "after", "holders"))).alias("runs"))

    def measure(batches):
        for batch in batches:
            out = []
            for doc, text, found in zip(*(column.to_pylist() for column in batch.columns)):
                data, spans = text.encode(), []
                for run in found:
                    start, end = passage_edges(data, run["start"], run["end"], run["before"], run["after"])
                    if spans and start <= spans[-1][1]:
                        spans[-1] = (min(start, spans[-1][0]), max(end, spans[-1][1]), spans[-1][2] | set(run["holders"]))
                    elif start < end:
                        spans.append((start, end, set(run["holders"])))
                for start, end, holders in spans:
                    words = count_words(data[start:end].decode())
                    if words >= least_words:
                        out.append({"doc": doc, "start": start, "end": end, "words": words, "earlier_doc_ids": sorted(holders)})
            yield pa.RecordBatch.from_pylist(out, schema=_PASSAGE)

    texts = _rows(documents).dropDuplicates(["doc"])
    found = texts.join(candidates, "doc").select("doc", "text", "runs").mapInArrow(
        measure, f"doc {DOC}, start long, end long, words long, earlier_doc_ids array<long>"
    )
    return scratch.finish(found)


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of each document that documents with smaller ids hold too.

    Reads ``doc_id`` and ``text``. Returns one row per passage: ``doc_id``,
    ``start`` and ``end`` (UTF-8 bytes), ``words`` and ``earlier_doc_ids``, the
    first holders of its chunks. A passage reaches as far as the text around
    its chunks equals that of the first holder of the outermost chunk, and has
    at least ``least_words`` words; text without spaces is measured by its
    characters. What a document repeats of itself doesn't count. Null and empty
    texts, and rows without a doc_id, have no passages; rows with equal ids
    count as one document.
    """
    return _passages(documents, least_words).select("doc.doc_id", "start", "end", "words", "earlier_doc_ids").distinct()


def cut_repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents``, all rows and columns, with each repeated passage left only in its first document."""

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, cut_spans)

    spans = _passages(documents, least_words).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    same = (F.col("d.doc_id") == F.col("s.doc.doc_id")) & (F.xxhash64("d.text") == F.col("s.doc.version"))
    rows = documents.alias("d").join(spans.alias("s"), same, "left")
    return rows.select(*[cut("d.text", "s._spans").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])
