"""Document fingerprints from short chains of content words behind common words.

Common words stand all over running text, but rarely in menus or tables. Each
one is an anchor, and the content words that follow it make a signature; the
set of a text's signatures is its fingerprint. Two fingerprints are compared by
the Jaccard similarity of the sets. Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

# Frequent function words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it not of on or that the this to was with "
    "au avec ce dans des du elle en est et il la le les mais ou par pas pour que qui sa se son sur un une "
    "als auch auf das dem den der des die ein eine er es für ist mit nicht sich sie und von zu "
    "al como con de del el ella esta la las lo los no para por que se sin su un una y"
).split()

ANCHOR_SHARE = 4

# Possessive, as the matcher would otherwise keep a frame on the stack for every word of a long run.
_RUN_OF_ANCHORS = f" (?:({'|'.join(sorted(set(ANCHORS)))}) )++"


def fingerprint(text: Column) -> Column:
    """The sorted signatures of a text as 32-bit hashes; null and wordless texts have none.

    A signature is the anchor and the next two content words. So that texts of
    few common words have signatures too, one content word in ANCHOR_SHARE, by
    its hash, is an anchor as well, and every word if a text has no other.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.split(F.trim(F.regexp_replace(plain, _RUN_OF_ANCHORS, " ^$1^")), " ")
    return F.array_sort(F.array_distinct(_once(marked, _chains)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chains(words: Column) -> Column:
    def signature(word: Column, then: Column) -> Column:
        anchored = word.startswith("^") | (F.pmod(F.hash(word), F.lit(ANCHOR_SHARE)) == 0)
        return F.when((word != "") & anchored, F.hash(word, F.substring_index(then, "^", -1)))

    def paired(found: Callable[[Column, Column], Column]) -> Column:
        return F.array_compact(F.zip_with(words, F.slice(words, 2, F.size(words)), found))

    return _once(paired(signature), lambda chains: F.when(F.size(chains) > 0, chains).otherwise(paired(lambda word, then: F.when(word != "", F.hash(word, then)))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def as_text(signatures: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits a signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of changed versions of them, and how alike they are.

    ``texts`` has ``doc_id``, ``text``, ``edited_text`` and ``next_id``, the
    document to compare with besides. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``. Null texts count as empty. Without a document
    ``next_id``, ``near_next`` is 0. ``doc_id`` is unique.
    """
    known = Scratch(texts.sparkSession).save(
        texts.select(
            "doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
            F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited_text")).alias("edited"),
        )
    )
    following = known.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return known.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        F.when(F.col("next").isNull(), 0.0).otherwise(likeness(F.col("own"), F.col("next"))).alias("near_next"),
    )
