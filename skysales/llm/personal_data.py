"""Personal data by fixed forms, and by contexts that are learned from them.

E-mail addresses, IP addresses, card and phone numbers of a fixed form are the
seeds. The words before a seed are a lexical pattern; other identifier-like
strings in the same places, or the same identifiers written otherwise, are
candidates. Patterns and identifiers make a graph in which Spark passes
confidence back and forth: a pattern is as good as the identifiers it
introduces, an identifier as good as its best pattern. Candidates of
high confidence are added to the seeds.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

KINDS = ("email", "ip", "card", "phone")

ROUNDS = 3
CONFIDENT = 0.8
# Imagined failures of every pattern, so that a few seeds don't make one certain.
DOUBT = 2.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is tried once, from its first digit: no later start in it can succeed where that failed.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile("[0-9@]")
# Strings that could be an identifier in another form, such as "name at host dot com" or a phone number without its plus.
_SPELT = re.compile(r"\b[\w.%+-]{2,64}(?: ?[\[(<{] ?at ?[\])>}] ?| at )[\w-]{1,63}(?:(?: ?[\[(<{] ?dot ?[\])>}] ?| dot |\.)[\w-]{2,63})+", re.IGNORECASE)
_NUMBER = re.compile(r"(?<![\w.])[0-9(](?:[ ().-]{0,3}[0-9]){6,18}(?!\w)")
_BEFORE = re.compile(r"(\w+)\W+(\w+)\W*$")

_MENTION = pa.struct([("kind", pa.int32()), ("seed", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.string()), ("identifier", pa.string())])
MENTIONS = "array<struct<kind:int,seed:boolean,start:bigint,end:bigint,pattern:string,identifier:string>>"


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(free, at + 1))
    return found


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every seed in code points, in that order; kinds as numbered in KINDS."""
    if not _SIGNS.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, form, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in form.finditer(text):
            # So long a card match has too many digits; a phone match may be mostly dots or spaces.
            digits = re.sub("[^0-9]", "", m[0]) if kind == 3 or m.end() - m.start() < 1000 else ""
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _identifier(kind: int, found: str) -> str:
    """The same for every way to write an identifier."""
    if kind == 0:
        plain = re.sub(r"[\s\[\]()<>{}]+", " ", found.lower())
        return re.sub(r" ?\bdot\b ?", ".", re.sub(r" ?\bat\b ?", "@", plain)).replace(" ", "")
    digits = re.sub("[^0-9]", "", found)
    return found if kind == 1 else digits[-10:] if kind == 3 else digits


def mentions(text: str) -> list[dict]:
    """Seeds, and candidates that overlap none, each with the two words before it."""
    seeds = fixed_forms(text)
    found = [(a, kind, b, True) for a, kind, b in seeds]
    taken = 0
    lower = text.lower()
    candidates = [(m.start(), 0, m.end()) for m in _SPELT.finditer(text)] if " at " in lower or "at" in lower and re.search(r"[\[(<{] ?at ?[\])>}]", lower) else []
    if _SIGNS.search(text):
        for m in _NUMBER.finditer(text):
            digits = sum(map(str.isdigit, m[0]))
            candidates.append((m.start(), 2 if digits >= 14 else 3, m.end()))
    spans = iter(seeds)
    seed = next(spans, None)
    for a, kind, b in sorted(candidates):
        while seed and seed[2] <= a:
            seed = next(spans, None)
        if a >= taken and not (seed and seed[0] < b) and not any(x < b and a < y for x, _, y in seeds if x < b):
            found.append((a, kind, b, False))
            taken = b
    out = []
    for a, kind, b, is_seed in sorted(found):
        before = _BEFORE.search(text[max(0, a - 60) : a])
        out.append({"kind": kind, "seed": is_seed, "start": a, "end": b, "pattern": " ".join(before.groups()).lower() if before else None, "identifier": _identifier(kind, text[a:b])})
    return out


def _confident(found: DataFrame, scratch: Scratch) -> DataFrame:
    """``kind`` and ``identifier`` of candidates that their contexts, or other ways of writing them, make certain."""
    edges = scratch.save(
        found.groupBy("kind", "pattern", "identifier").agg(F.count("*").alias("n"), F.max(F.col("seed").cast("double")).alias("seed"))
    )
    known = edges.groupBy("kind", "identifier").agg(F.max("seed").alias("score"))
    seeds = known.withColumnRenamed("score", "seed")
    for _ in range(ROUNDS):
        patterns = (
            edges.where("pattern is not null").drop("seed").join(known, ["kind", "identifier"])
            .groupBy("kind", "pattern").agg((F.sum("score") / (F.count("*") + F.lit(DOUBT))).alias("trust"))
        )
        best = edges.join(patterns, ["kind", "pattern"]).groupBy("kind", "identifier").agg(F.max("trust").alias("trust"))
        known = scratch.save(
            seeds.join(best, ["kind", "identifier"], "left").select("kind", "identifier", F.greatest("seed", F.coalesce("trust", F.lit(0.0))).alias("score"))
        )
    return known.where(F.col("score") >= CONFIDENT).select("kind", "identifier")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text.

    Reads ``doc_id`` and ``text``; a null text counts as empty. Returns one row
    per row: ``doc_id``, ``base`` (seeds) and ``spans`` (seeds and what their
    contexts add), arrays of (start, kind, end) in that order, with code
    points as places and kinds as numbered in KINDS. Repeated rows are answered
    once each.
    """

    def run(batches):
        for batch in batches:
            rows = [mentions(t.as_py() or "") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(_MENTION))], ["doc_id", "mentions"])

    scratch = Scratch(documents.sparkSession)
    rows = scratch.save(
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(run, f"doc_id long, mentions {MENTIONS}")
        .withColumn("row", F.monotonically_increasing_id())
    )
    found = rows.select("row", F.inline("mentions"))
    added = (
        found.where("not seed").join(_confident(found, scratch), ["kind", "identifier"], "left_semi")
        .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    )
    base = F.transform(F.filter("mentions", lambda m: m["seed"]), lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    return rows.join(added, "row", "left").select(
        "doc_id", F.array_sort(base).alias("base"), F.array_sort(F.concat(base, F.coalesce("added", F.array_except(base, base)))).alias("spans")
    )


def spans_text(spans: str):
    """A column of spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` with every seed replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf("string")
    def mask(texts):
        def one(text):
            kept, at = [], 0
            for start, kind, end in fixed_forms(text):
                if start >= at:
                    kept += [text[at:start], f"<{KINDS[kind]}>"]
                    at = end
            return "".join([*kept, text[at:]])

        return texts.map(one, na_action="ignore")

    return documents.select("doc_id", mask("text").alias("text"))
