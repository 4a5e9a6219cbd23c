"""Lines that repeat an earlier line but for one word, in any document.

Equal lines are found by digest, however short they are. For the others, a line
is joined to others through its deletion neighbourhood: a key for the
line with each single word left out, and one for the whole line. Two lines share
such a key exactly if one word was changed, added or removed between them. A key
is an exclusive-or of hashes of words with their places, so running totals over
the words give all keys of a line at once. A line needs keys only if another
line has the same first or the same last half, since one edit leaves one half
as it is. Only the earliest line of each key is kept, never pairs, so a key with
many lines costs no more than its rows. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import hot_keys, salted_join
from ..session import shuffle_partitions
from .key_filter import with_possible_keys
from .scratch import Scratch

# Two lines one word apart are alike if both have so many words, or if what they share has so many characters.
# Shorter ones, such as "Chapter two" after "Chapter one", differ for good reasons.
LEAST_WORDS = 5
LEAST_SHARED = 20

# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters. Each character is a word there.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def _words_in(line: str | Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _even(raw: Column) -> Column:
    """A line's words parted by single spaces."""
    uneven = raw.contains("  ") | raw.contains("\t") | raw.contains("\r") | raw.contains("\v") | raw.contains("\f")
    return F.trim(F.when(uneven, F.regexp_replace(raw, r"\s+", " ")).otherwise(raw))


def _parted(line: Column) -> Column:
    """An even line with characters of scripts without spaces as words of their own."""
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(_UNSPACED)
    return F.when(unspaced, _even(F.regexp_replace(line, _UNSPACED, " $1 "))).otherwise(line)


def _letters_in(line: str) -> Column:
    return F.length(F.replace(line, F.lit(" "), F.lit("")))


def _lines(documents: DataFrame) -> DataFrame:
    """Each line that isn't blank, with its place, and in ``spaced`` how many words its spaces make.

    It is made inside the array, so what uses it more than once doesn't make it again.
    """
    rows = documents.where("doc_id is not null and text is not null")
    made = F.transform(F.transform(F.split("text", "\n"), _even), lambda line: F.struct(_words_in(line).alias("spaced"), _parted(line).alias("line")))
    return rows.select(F.col("doc_id").cast("long"), F.posexplode(made).alias("line_no", "made")).select("doc_id", "line_no", "made.*").where("line != ''")


def _lines_at(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The lines at ``places`` (distinct doc_id and line_no, any other columns), for which each text with such a line moves once."""
    of_text = places.groupBy("doc_id").agg(F.collect_list(F.struct(*[c for c in places.columns if c != "doc_id"])).alias("wanted"))
    rows = with_possible_keys(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", places.select("doc_id").distinct()).join(of_text, "doc_id")
    # The outer array has one element, the split text, so that it is split once and not for every line.
    pick = lambda lines: F.transform("wanted", lambda w: F.struct(w.alias("at"), F.get(lines, w["line_no"]).alias("raw")))
    found = rows.select("doc_id", F.inline(F.flatten(F.transform(F.array(F.split("text", "\n")), pick))))
    return found.where("raw is not null").select("doc_id", "at.*", _even(F.col("raw")).alias("line")).withColumns(
        {"spaced": _words_in("line"), "line": _parted(F.col("line"))}
    ).dropDuplicates(["doc_id", "line_no"])


def _half_keys(line: str, words: str) -> Column:
    """Keys of both halves, as a line of its own length and as one with a word more than its partner."""
    keys = []
    for partner in (F.col(words), F.col(words) - 1):
        first = F.floor(partner / 2).cast("int")
        keys.append(F.xxhash64(partner, F.lit(1), F.call_function("substring_index", F.col(line), F.lit(" "), first)))
        keys.append(F.xxhash64(partner, F.lit(2), F.call_function("substring_index", F.col(line), F.lit(" "), first - partner)))
    return F.array(*keys)


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """Keys of each line without its k-th word, and of the whole line as ``gone`` 0.

    ``lines`` has ``place``, ``line``, in ``low`` and ``high`` the first and
    last word that the edit can concern, and in ``spare`` how many letters a
    word may have so that enough is left without it.
    """
    words = lines.select("place", "low", "high", "spare", F.posexplode(F.split("line", " ")).alias("at", "word")).select(
        "place", F.col("at").between(F.col("low"), F.col("high")) & (F.length("word") <= F.col("spare")), (F.col("spare") >= 0).alias("whole"),
        "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved"),
    ).toDF("place", "without", "whole", "at", "here", "moved")
    inside = Window.partitionBy("place").orderBy("at")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    totals = words.select(
        "place", "without", "whole", "at", "here",
        F.bit_xor("here").over(upto).alias("before"),
        F.bit_xor("moved").over(upto).alias("moved"),
        F.bit_xor("moved").over(Window.partitionBy("place")).alias("all_moved"),
        F.lead("at").over(inside).isNull().alias("last"),
    )
    without = F.col("before").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("all_moved")).bitwiseXOR(F.col("moved"))
    keys = F.array(
        F.when(F.col("without"), F.struct((F.col("at") + 1).alias("gone"), without.alias("key"))),
        F.when(F.col("last") & F.col("whole"), F.struct(F.lit(0).alias("gone"), F.col("before").alias("key"))),
    )
    return totals.select("place", F.inline(F.array_compact(keys)))


def _one_edit(line: str, other: str) -> Column:
    """True if two lines differ by one word changed, added or removed."""
    a, b = F.split(line, " "), F.split(other, " ")
    equal_from_start = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    rest = lambda words, skip: F.slice(words, equal_from_start + skip, F.greatest(F.size(words), F.lit(1)))
    return (
        F.when(equal_from_start == 0, False)
        .when(F.size(a) == F.size(b), rest(a, 1) == rest(b, 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, 1) == rest(b, 0))
        .when(F.size(a) + 1 == F.size(b), rest(a, 0) == rest(b, 1))
        .otherwise(False)
    )


def _near_lines(documents: DataFrame, firsts: DataFrame, least_words: int, scratch: Scratch) -> DataFrame:
    """Distinct lines (``place``) one edit away from an earlier one (``kept``)."""
    spark = documents.sparkSession
    halves = firsts.select("place", F.posexplode("halves").alias("which", "half"))
    shared = scratch.save(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1"))
    hot = hot_keys(shared, "half", "n", shuffle_partitions(spark))
    equal_first = F.col("which") % 2 == 0
    suspects = scratch.save(
        salted_join(halves, shared.select("half"), "half", "half", hot, how="left_semi")
        .groupBy("place.doc_id", "place.line_no").agg(F.max(~equal_first).alias("in_first"), F.max(equal_first).alias("in_last"))
    )
    # Where only the first half equals another line's, the edit is not there.
    middle = F.floor((_words_in("line") - 1) / 2).cast("int")
    low, high = F.when(F.col("in_first"), 0).otherwise(middle), F.when(F.col("in_last"), F.length("line")).otherwise(middle + 1)
    spare = F.when(F.col("spaced") >= least_words, F.length("line")).otherwise(_letters_in("line") - LEAST_SHARED)
    lines = scratch.save(
        _lines_at(documents, suspects)
        .select(F.struct("doc_id", "line_no").alias("place"), "line", low.alias("low"), high.alias("high"), spare.alias("spare"))
    )
    keys = scratch.save(_neighbourhood(lines))
    by_gone = keys.groupBy("key", "gone").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    met = scratch.save(
        by_gone.groupBy("key").agg(
            F.map_from_entries(F.collect_list(F.struct("gone", "first"))).alias("firsts"), F.min("first").alias("any"), F.sum("n").alias("n")
        ).where("n > 1")
    )
    hot = hot_keys(met, "key", "n", shuffle_partitions(spark))
    joined = salted_join(keys, met.select("key", "firsts", "any"), "key", "key", hot)
    partner = F.when(F.col("gone") == 0, F.col("any")).otherwise(F.least(F.try_element_at("firsts", "gone"), F.try_element_at("firsts", F.lit(0))))
    pairs = scratch.save(joined.select("place", partner.alias("kept")).where("kept < place").groupBy("place").agg(F.min("kept").alias("kept")))
    scratch.discard(shared, suspects, keys, met)
    both = pairs.join(lines.select("place", "line"), "place").join(lines.select(F.col("place").alias("kept"), F.col("line").alias("other")), "kept")
    without_digits = [F.regexp_replace(c, r"\p{N}+", "") for c in ("line", "other")]
    return both.where(_one_edit("line", "other")).select("place", "kept", (without_digits[0] == without_digits[1]).alias("in_number"))


def _repeats(documents: DataFrame, least_words: int) -> DataFrame:
    """``place`` and ``kept`` of repeated lines, ``edits``, and whether the edit is ``in_number``, between lines equal but for digits."""
    scratch = Scratch(documents.sparkSession)
    editable = (F.col("spaced") >= least_words) | (_letters_in("line") >= LEAST_SHARED)
    all_lines = scratch.save(
        _lines(documents).withColumn("words", _words_in("line"))
        .select(F.struct("doc_id", "line_no").alias("place"), F.unhex(F.md5("line")).alias("digest"), F.when(editable, _half_keys("line", "words")).alias("halves"))
    )
    firsts = scratch.save(all_lines.groupBy("digest").agg(F.min("place").alias("first"), F.any_value("halves").alias("halves"), F.count("*").alias("n")))
    copied = firsts.where("n > 1")
    hot = hot_keys(copied, "digest", "n", shuffle_partitions(documents.sparkSession))
    equal = salted_join(all_lines.select("place", "digest"), copied.select("digest", "first"), "digest", "digest", hot, salt_columns=["place"])
    equal = equal.where("first < place").select("place", F.col("first").alias("kept"), F.lit(False).alias("in_number"), F.lit(0).alias("edits"))
    near = _near_lines(documents, firsts.select(F.col("first").alias("place"), "halves"), least_words, scratch).withColumn("edits", F.lit(1))
    return scratch.finish(equal.union(near))


def repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines that are equal to an earlier line, or one word away from it.

    Reads ``doc_id`` and ``text``. Lines end at line feeds and are compared by
    their words, whatever white space parts them. Earlier means a smaller
    doc_id, then a smaller line number. Returns one row per such line:
    ``doc_id``, ``line_no`` (from 0), ``kept_doc_id`` and ``kept_line_no``, the
    earliest line it repeats, and ``edits`` (0 or 1). Equal lines count however
    short they are. Lines one word apart count if both have ``least_words``
    words or if they share LEAST_SHARED letters; in scripts without spaces each
    character is a word to edit. Blank lines are left alone, and so are null
    texts and rows without a doc_id; rows with equal ids count as one document.
    """
    return _repeats(documents, least_words).select(
        "place.doc_id", "place.line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"), "edits"
    ).distinct()


def drop_repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents``, all columns, with repeated lines left only where they stand first.

    A line one word apart from an earlier one goes if that one repeats no other
    itself, so that it surely stays, and if they differ in more than a number, as
    rows of a table do. A document that had words and has none left is dropped
    with its lines.
    """
    repeats = _repeats(documents, least_words)
    chained = repeats.select(F.col("place").alias("kept")).distinct()
    edited = repeats.where("edits = 1 and not in_number").join(chained, "kept", "left_anti")
    places = repeats.where("edits = 0").select("place").union(edited.select("place"))
    gone = places.groupBy("place.doc_id").agg(F.collect_set("place.line_no").alias("_gone"))
    rows = documents.alias("d").join(gone.alias("g"), F.col("d.doc_id") == F.col("g.doc_id"), "left")
    kept = F.array_join(F.filter(F.split("d.text", "\n"), lambda line, k: ~F.array_contains("g._gone", k)), "\n")
    text = F.when(F.col("g._gone").isNull(), F.col("d.text")).otherwise(kept)
    return rows.where(F.col("g._gone").isNull() | text.rlike(r"\S")).select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])
