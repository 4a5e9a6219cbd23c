"""How the sources of a language differ in the words they use.

Words that enough documents of a language hold are its terms; they are counted
exactly in a first pass. Each language's terms then get perfect hashes, in
shards of bounded size, which every worker receives. The second pass counts the
terms of every source in arrays that have one place for each term and nothing
else. A vocabulary beyond what workers should hold takes several such passes,
each with other shards.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .perfect_hash import PerfectHash
from .scratch import Scratch
from .terms import LETTERS, text_bytes, word_lists

# Bytes of terms in a shard and of all shards in a pass, and entries that a task counts before it hands them on.
SHARD_BYTES = 1 << 24
PASS_BYTES = 1 << 27
HELD_ENTRIES = 1 << 20

# Counts in the table of sources by terms that one task compares.
COMPARED_COUNTS = 1 << 21

SCALE = 1_000_000_000


def term_frequencies(documents: DataFrame, least: int) -> DataFrame:
    """``lang`` and ``term``, for terms in ``least`` documents of the language or more."""

    def count(batches):
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text"))):
                held[lang].update({word for words in word_lists(text, LETTERS) for word in words})
            if sum(map(len, held.values())) > HELD_ENTRIES:
                yield _entries(held)
                held.clear()
        yield _entries(held)

    def _entries(held) -> pa.RecordBatch:
        langs = [lang for lang, terms in held.items() for _ in terms]
        terms = pa.array([term for found in held.values() for term in found], pa.binary()).cast(pa.string())
        return pa.record_batch([pa.array(langs, pa.string()), terms, pa.array([n for found in held.values() for n in found.values()], pa.int64())], ["lang", "term", "documents"])

    found = documents.select("lang", "text").mapInArrow(count, "lang string, term string, documents bigint")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).select("lang", "term")


def _shard(shards: Column) -> Column:
    return F.pmod(F.crc32(F.col("term").cast("binary")), shards)


def hash_shards(terms: DataFrame) -> DataFrame:
    """One perfect hash per shard of a language's terms: ``lang``, ``shards``, ``shard``, ``bytes`` and ``packed``."""
    bulk = terms.groupBy("lang").agg(F.ceil(F.sum(F.octet_length("term") + 16) / SHARD_BYTES).alias("shards"))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        packed = pickle.dumps(PerfectHash(table.column("term").cast(pa.binary()).to_pylist()))
        return pa.table({"lang": [key[0].as_py()], "shards": [key[1].as_py()], "shard": [key[2].as_py()], "bytes": [len(packed)], "packed": [packed]})

    dealt = terms.join(bulk, "lang").withColumn("shard", _shard(F.col("shards")))
    return dealt.groupBy("lang", "shards", "shard").applyInArrow(build, "lang string, shards bigint, shard bigint, bytes bigint, packed binary")


def _passes(sizes: list) -> Iterator[list]:
    """Shards in groups of at most PASS_BYTES, or of one shard."""
    group, held = [], 0
    for row in sizes:
        if group and held + row["bytes"] > PASS_BYTES:
            yield group
            group, held = [], 0
        group.append(row)
        held += row["bytes"]
    if group:
        yield group


def _recount(documents: DataFrame, shards: list) -> DataFrame:
    """How often each source uses the terms of some shards; a row per task, source and term."""
    shared = documents.sparkSession.sparkContext.broadcast([(row["lang"], row["shards"], row["shard"], row["packed"]) for row in shards])

    def count(batches):
        hashes: dict[str, list] = defaultdict(list)
        for lang, of, shard, packed in shared.value:
            hashes[lang].append((of, shard, pickle.loads(packed)))
        slots: dict[tuple[str, str], list[np.ndarray]] = {}
        for batch in batches:
            words: dict[tuple[str, str], Counter] = defaultdict(Counter)
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), text_bytes(batch.column("text"))):
                if lang in hashes:
                    for part in word_lists(text, LETTERS):
                        words[lang, source].update(part)
            for (lang, source), found in words.items():
                if (lang, source) not in slots:
                    slots[lang, source] = [np.zeros(len(h), dtype=np.int64) for _, _, h in hashes[lang]]
                _add(found, hashes[lang], slots[lang, source])
                if sum(len(s) for held in slots.values() for s in held) > 16 * HELD_ENTRIES:
                    yield from _hand_on(slots, hashes)
                    slots.clear()
        yield from _hand_on(slots, hashes)

    def _add(found: Counter, hashes: list, held: list[np.ndarray]) -> None:
        strings, counts = list(found), np.fromiter(found.values(), np.int64, len(found))
        for (of, shard, perfect), places in zip(hashes, held):
            mine = range(len(strings)) if of == 1 else [k for k, s in enumerate(strings) if crc32(s) % of == shard]
            at = perfect.find([strings[k] for k in mine])
            places[at[at >= 0]] += counts[mine][at >= 0]

    def _hand_on(slots, hashes) -> Iterator[pa.RecordBatch]:
        for (lang, source), held in slots.items():
            for (_, _, perfect), places in zip(hashes[lang], held):
                used = np.flatnonzero(places)
                terms = perfect.strings.take(pa.array(used)).cast(pa.binary()).cast(pa.string())
                yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()), terms, pa.array(places[used])], ["lang", "source", "term", "count"])

    return documents.mapInArrow(count, "lang string, source string, term string, count bigint")


def count_terms(documents: DataFrame, terms: DataFrame, scratch: Scratch) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``count``, how often the source uses the term, if it does."""
    shards = scratch.save(hash_shards(terms))
    counts = None
    for group in _passes(shards.select("lang", "shard", "bytes").orderBy("lang", "shard").collect()):
        wanted = F.broadcast(documents.sparkSession.createDataFrame([(r["lang"], r["shard"]) for r in group], "lang string, shard bigint"))
        found = _recount(documents, shards.join(wanted, ["lang", "shard"]).collect())
        counts = found if counts is None else counts.union(found)
    if counts is None:
        return terms.select("lang", F.lit("").alias("source"), "term", F.lit(0).cast("bigint").alias("count")).where("false")
    return counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))


def _rate(count: Column) -> Column:
    """Uses of a term per billion, each term counted twice more than it stands; ``n`` uses of ``v`` terms in all."""
    scaled = F.lit(SCALE) * (count + 2).cast("decimal(20,0)")
    return F.when(F.col("v") > 0, 1 + F.call_function("div", scaled, (F.col("n") + 2 * F.col("v")).cast("decimal(20,0)"))).otherwise(1)


def _difference(p: str, q: str) -> Column:
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(p) + F.col(q))


def compare_sources(rates: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source) and ``value``, their difference added up over all terms.

    Terms are dealt to blocks whose table of sources by terms stays bounded.
    Every block knows all sources, also those that use none of its terms.
    """
    blocks = groups.groupBy("lang").agg((1 + F.floor(F.count("*") * F.max("v") / COMPARED_COUNTS)).alias("blocks"))
    cells = rates.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "source", "term", "rate")
    known = groups.join(blocks, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), F.col("unused").alias("rate")
    )

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        is_source = table.column("term").is_null().combine_chunks()
        own, used = table.filter(is_source).sort_by("source"), table.filter(pc.invert(is_source))
        sources = own.column("source").combine_chunks()
        terms = used.column("term").combine_chunks().dictionary_encode() if used.num_rows else None
        rate = np.repeat(own.column("rate").to_numpy()[:, None], len(terms.dictionary) if terms is not None else 0, axis=1)
        if terms is not None:
            rate[pc.index_in(used.column("source"), sources).to_numpy(), terms.indices.to_numpy()] = used.column("rate").to_numpy()
        for k in range(len(sources)):
            others = np.delete(np.arange(len(sources)), k)
            values = ((rate - rate[k]) ** 2 // (rate + rate[k])).sum(axis=1)[others]
            yield pa.record_batch(
                [pa.repeat(key[0], len(others)), pa.repeat(sources[k], len(others)), sources.take(pa.array(others)), pa.array(values)], ["lang", "source", "item", "value"]
            )

    pairs = cells.union(known).groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value bigint")
    return pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """How far the sources of each language lie apart, and which terms set each one off.

    Reads ``text``, ``lang`` and ``source``; nulls count as empty. A term is a
    run of letters and characters beyond ASCII, A-Z as a-z, that stands in
    ``least_documents`` documents of its language or more. Repeated rows count
    each. All arithmetic is exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair`` the items are all other sources of the language, and the value
    is how much their use of terms differs. In part ``term`` they are the up to
    ``top_terms`` terms that the source uses most above the language's average.
    Ranks start at 1 for the greatest value, equal ones in the order of their bytes.
    """
    scratch = Scratch(documents.sparkSession)
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = scratch.save(term_frequencies(documents, least_documents))
    counts = scratch.save(count_terms(documents, terms, scratch))

    sizes = terms.groupBy("lang").agg(F.count("*").alias("v"))
    uses = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = documents.select("lang", "source").distinct().join(uses, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["n", "v"]).withColumn("unused", _rate(F.lit(0)))
    groups = scratch.save(groups)
    rates = scratch.save(counts.join(groups, ["lang", "source"]).select("lang", "source", "term", "count", _rate(F.col("count")).alias("rate")))

    whole = groups.groupBy("lang").agg(F.sum("n").alias("n"), F.max("v").alias("v"))
    usual = rates.groupBy("lang", "term").agg(F.sum("count").alias("count")).join(whole, "lang").select("lang", "term", _rate(F.col("count")).alias("usual"))
    above = rates.join(usual, ["lang", "term"]).where(F.col("rate") > F.col("usual")).select("lang", "source", F.col("term").alias("item"), _difference("rate", "usual").alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [
        ("pair", compare_sources(rates.drop("count"), groups).withColumn("rank", place)),
        ("term", above.withColumn("rank", place).where(F.col("rank") <= top_terms)),
    ]
    pairs, top = [part.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, part in parts]
    return pairs.union(top)
