"""Find passages of benchmark items in documents, and remove them or their documents.

The items' word windows are normalised and put into a hash set that every
worker gets. Windows of whole documents are looked up by hash, and a hit counts
once its words are equal. The set's size is checked: a benchmark beyond
``BLOCK_CHARS`` is taken in several blocks, each in a pass of its own that adds
to what the passes before it found.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch
from .words import LOWER, blocks, byte_table, cut_spans, hash_runs, hash_words

WINDOW = 13
BLOCK_CHARS = 50_000_000

# Letters, digits and everything beyond ASCII.
WORD_BYTES = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))[LOWER]

FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"
_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)
_BITS = np.uint64((1 << 20) - 1)


def _phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(LOWER[data[a:b]].tobytes() for a, b in zip(starts.tolist(), ends.tolist()))


class Windows:
    """The windows of some items: by length in words, a bit map over hashes, and the items of each phrase."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        self.maybe: dict[int, np.ndarray] = {}
        for block in blocks(pa.array([text for _, text in items], pa.string())):
            found = hash_words(block, WORD_BYTES)
            for row, (begin, end) in enumerate(zip(found.of_text[:-1].tolist(), found.of_text[1:].tolist())):
                size = min(length, end - begin)
                if not size:
                    continue
                bits = self.maybe.setdefault(size, np.zeros(1 << 20, dtype=bool))
                bits[hash_runs(found.hashes[begin:end], size) & _BITS] = True
                for i in range(begin, end - size + 1):
                    self.items[_phrase(block.data, found.starts[i : i + size], found.ends[i : i + size])].add(items[block.first + row][0])

    def scan(self, texts: pa.Array, before: list[dict | None]) -> list[dict]:
        """What FOUND holds for each text, together with what earlier passes found."""
        out = []
        for block in blocks(texts):
            found = hash_words(block, WORD_BYTES)
            hit = np.zeros(len(found.hashes) + 1, dtype=bool)
            items: dict[int, set[str]] = defaultdict(set)
            for size, bits in self.maybe.items():
                for i in np.flatnonzero(bits[hash_runs(found.hashes, size) & _BITS]).tolist():
                    row = int(np.searchsorted(found.of_text, i, side="right")) - 1
                    if i + size <= found.of_text[row + 1]:
                        known = self.items.get(_phrase(block.data, found.starts[i : i + size], found.ends[i : i + size]))
                        if known:
                            hit[i : i + size] = True
                            items[row] |= known
            for row, (begin, end) in enumerate(zip(found.of_text[:-1].tolist(), found.of_text[1:].tolist())):
                seen, base, spans = before[block.first + row], int(block.offsets[row]), []
                if seen and seen["spans"]:
                    items[row] |= set(seen["items"])
                    for span in seen["spans"]:
                        a, b = np.searchsorted(found.starts[begin:end], [base + span["start"], base + span["end"]])
                        hit[begin + a : begin + b] = True
                if row in items:
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[begin:end], [False]]).astype(np.int8)))
                    spans = [{"start": int(found.starts[begin + a]) - base, "end": int(found.ends[begin + b - 1]) - base} for a, b in edges.reshape(-1, 2)]
                out.append({"n_words": end - begin, "n_hit": int(hit[begin:end].sum()), "items": sorted(items.get(row, ())), "spans": spans})
        return out


def _with_hits(documents: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, str]:
    """``documents`` with one more column of type FOUND, and that column's name."""
    spark = documents.sparkSession
    name = "found"
    while name in documents.columns:
        name = f"_{name}"
    marked = documents.withColumn(name, F.lit(None).cast(FOUND))
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    passes = max(1, -(-int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    for k in range(passes):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()]
        shared = spark.sparkContext.broadcast(block)

        def scan(batches, shared=shared):
            windows = Windows(shared.value, window)
            for batch in batches:
                rows = windows.scan(batch.column("text"), batch.column(name).to_pylist())
                yield pa.record_batch([*batch.columns[:-1], pa.array(rows, _FOUND)], batch.schema.names)

        marked = marked.mapInArrow(scan, marked.schema)
        if passes > 1:
            marked = Scratch(spark).save(marked)
    return marked, name


def _contaminated(found: str):
    """A twentieth of the words, at least one, lies in benchmark windows."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the benchmark. A passage is ``window`` consecutive words of an item, or all
    words of a shorter one. A null or wordless text, or item, has none.

    Returns, per row: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids as
    sorted strings), ``spans`` (places of hit words, as UTF-8 bytes) and
    ``contaminated``, true if a twentieth of the words or more are hit.
    """
    marked, found = _with_hits(documents.select("doc_id", "text"), benchmark, window)
    return marked.select("doc_id", f"{found}.*", _contaminated(found).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents``, all columns, that are not contaminated."""
    marked, found = _with_hits(documents, benchmark, window)
    return marked.where(~_contaminated(found)).select(*documents.columns)


def cut_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents``, all rows and columns, with the hit words cut out of ``text``."""
    marked, found = _with_hits(documents, benchmark, window)

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, cut_spans)

    return marked.withColumn("text", cut("text", f"{found}.spans")).select(*documents.columns)
