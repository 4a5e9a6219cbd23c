"""Runnable jobs over the landed tables ``documents``, ``benchmark`` and ``labels``.

Each takes a SparkSession and the folder of the tables, applies one operator to
the whole table and returns a row per document, piece or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import chat, decontamination, language, line_duplicates, near_duplicates, packing, quality, repeated_passages, resampling, source_divergence
from . import personal_data as private


# Scores at or above this count as good.
GOOD_QUALITY = 0.3


def _fold(folds: int):
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens, with a checksum of its token ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word runs are at least 85 per cent alike."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, with a digest of the items."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from learning."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _fold(5) == 0
    scored = quality.score_quality(documents, quality.fit_quality_model(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    documents = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    found = language.identify_languages(documents, language.fit_language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _when_kind(kind: int):
    return lambda span: F.when(span["kind"] == kind, 1)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of e-mail and IP addresses, card and phone numbers in every document."""
    found = private.find_personal_data(_table(spark, folder, "documents"))
    counts = [F.size(F.array_compact(F.transform("base", _when_kind(k)))).cast("long").alias(f"n_{name}") for k, name in enumerate(private.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(private.spans_text("base"), 256).alias("base_sha256"), private.spans_text("spans").alias("spans")
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents with smaller ids hold too, with those documents."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def near_equal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an earlier line of any document but for one word at most."""
    return line_duplicates.repeated_lines(_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that they resemble the benchmark, with the scores of all."""
    return resampling.draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Chat records put into the template and read back, as a row of sizes and digests per conversation."""
    return chat.conversation_digests(chat.read_turns(chat.format_turns(records)))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one off."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))
