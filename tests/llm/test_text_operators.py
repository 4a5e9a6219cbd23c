"""Text operators against brute force on small documents, all made up for these tests, odd rows among them."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skysales.llm import (
    decontamination,
    fingerprints,
    fixity,
    language,
    line_duplicates,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
)
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, n_words string, found int, component_id string, score string"


def prose(seed: int, words: int) -> str:
    choice = random.Random(seed).choice
    return " ".join(choice(["the", "of", "and"]) if k % 3 == 0 else "".join(choice("abcdefghij") for _ in range(6)) for k in range(words))


def changed(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "other"
    return " ".join(words)


LONG = prose(1, 200)
TEXTS = [
    (1, LONG), (2, LONG), (3, changed(LONG, 50)), (4, None), (5, ""), (6, "  \n "), (7, "one two"), (8, "one two"), (9, "ONE two"),
    (10, prose(2, 20_000)), (11, prose(3, 60) + "\n" + prose(4, 60)), (12, prose(5, 40) + "\n" + changed(prose(4, 60), 7)),
    (None, "a row without an id"), (None, None), (13, prose(6, 30) + " " + " ".join(LONG.split()[20:100])), (13, prose(6, 30) + " " + " ".join(LONG.split()[20:100])),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x", 1, "y", "z") for i, t in TEXTS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_of_plain_texts_go_to_the_model_without_the_tokenizer_around_it(monkeypatch):
    import tokenizers

    class Watched:
        words = 0

        def __init__(self, tokenizer):
            self.tokenizer, self.model = tokenizer, tokenizer.model

        @classmethod
        def from_str(cls, text, load=tokenizers.Tokenizer.from_str):
            return cls(load(text))

        def encode_batch_fast(self, texts, **options):
            Watched.words += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Watched)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = packing.TextEncoder(file.read())
    text = "Größe ÀÖØÞ öøÿß 2024: can(not) e.g. {x} -- CAFÉ\tnaïve!?"
    ids = encode([text])
    assert Watched.words == 0
    assert np.frombuffer(ids[0], "<u4").tolist() == encode.whole.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_leaves_no_words_in_the_memory_of_workers(spark, docs):
    packing.pack_documents(docs).count()
    packing.pack_documents(docs).collect()

    def remembered(batches):
        list(batches)
        encoders = packing.TextEncoder._of.values()
        yield pa.record_batch([pa.array([len(encoders)]), pa.array([sum(len(e.known) for e in encoders)])], ["encoders", "words"])

    found = spark.range(0, 8, 1, 8).mapInArrow(remembered, "encoders long, words long").collect()
    assert any(r.encoders for r in found)
    assert not any(r.words for r in found)


def test_comparing_sets_takes_little_more_memory_than_their_shared_counts():
    random_ = np.random.default_rng(3)
    common = np.arange(100, dtype=np.uint64)
    sets = [np.sort(random_.choice(common, size, replace=False)) for size in random_.integers(70, 101, 1500)]
    tracemalloc.start()
    found = near_duplicates.links_within(list(range(1500)), sets, None, 90)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10 * 1500**2
    links = [[j for j in range(1500) if 100 * k[j] >= 90 * (len(sets[i]) + len(sets[j]) - k[j])] for i, k in enumerate(_shared(sets))]
    seen, ends = set(), {}
    for i in range(1500):  # every set that is reached from an earlier one hangs on the first of them
        todo = [] if i in seen else [i]
        while todo:
            at = todo.pop()
            if at not in seen:
                seen.add(at)
                ends[at] = i
                todo += links[at]
    assert found == [(i, ends[i]) for i in range(1500) if ends[i] != i]


def _shared(sets):
    has = np.zeros((len(sets), 100), dtype=np.int64)
    for i, s in enumerate(sets):
        has[i, s.astype(np.int64)] = 1
    return (has @ has.T).tolist()


def test_packing_keeps_every_token_once_without_padding(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(docs).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, text in TEXTS[:12]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows = sorted(pieces[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.token_ids for p in rows), "<u4").tolist() == ids
        assert all(p.doc_tokens == len(ids) for p in rows)
    assert sum(p.length for p in pieces[13]) == 2 * pieces[13][0].doc_tokens  # the repeated row is packed twice
    for rows in sequences.values():
        filled = 0
        for p in sorted(rows, key=lambda p: p.offset):
            assert p.offset == filled
            filled += p.length
        assert filled <= 4096 and filled & (filled - 1) == 0
    assert packing.pack_documents(none).count() == 0


def test_near_duplicates(docs, none):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words=3, percent=85).where("doc_id is not null").collect()}
    assert [got[i].component_id for i in range(1, 14)] == [1, 1, 1, 4, 5, 6, 7, 7, 7, 10, 11, 12, 13]
    assert [got[i].n_shingles for i in (1, 4, 5, 6, 7)] == [198, 0, 0, 0, 1]
    assert {i for i, r in got.items() if r.kept} == {1, 4, 5, 6, 7, 10, 11, 12, 13}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (2, 3, 8, 9)").count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0


def test_sketches_agree_as_often_as_sets_do():
    random_hashes = np.random.default_rng(0).integers(1, 1 << 63, 120, dtype=np.uint64)
    for size in (2, 5, 100):
        a, b = near_duplicates.sketch(random_hashes[:size], 4000), near_duplicates.sketch(random_hashes[1 : size + 1], 4000)
        assert abs((a == b).mean() - (size - 1) / (size + 1)) < 0.04


def test_repeated_passages_are_found_wherever_they_stand(docs, none):
    got = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert set(got) == {2, 3, 12, 13}
    assert got[13].earlier_doc_ids == [1]
    assert prose(6, 30) in repeated_passages.cut_repeated_passages(docs).where("doc_id = 13").first().text
    assert repeated_passages.repeated_passages(none).count() == 0


def test_passages_reach_to_their_edges(spark):
    choice = random.Random(6).choice
    chinese = "".join(chr(0x4E00 + random.Random(7 + k).randrange(5000)) for k in range(120))
    rows, want = [], {}
    for k in range(0, 600, 2):
        shared = prose(1000 + k, 50)
        for j in (k, k + 1):
            before = prose(5000 + j, choice([20, 25])) + (" X " if j > k else " Y ")
            rows.append((j, before + shared + (" X " if j > k else " Y ") + prose(9000 + j, 20)))
        want[k + 1] = (len(before) - 1, len(before) + len(shared) + 1)
    rows += [(1000, "一二三" + chinese + "四五六"), (1001, "七八九" + chinese + "十百千")]
    want[1001] = (9, 369)
    got = {r.doc_id: (r.start, r.end) for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == want


def test_repeated_lines(docs, none):
    got = {(r.doc_id, r.line_no): (r.kept_doc_id, r.edits) for r in line_duplicates.repeated_lines(docs).collect()}
    assert got == {(2, 0): (1, 0), (3, 0): (1, 1), (8, 0): (7, 0), (12, 1): (11, 1)}
    kept = {r.doc_id: r.text for r in line_duplicates.drop_repeated_lines(docs).where("doc_id is not null").collect()}
    assert 2 not in kept and 8 not in kept and kept[12] == prose(5, 40) and kept[5] == "" and kept[4] is None
    assert line_duplicates.repeated_lines(none).count() == 0


def test_short_and_unspaced_lines(spark):
    chinese = "春天来了河边的柳树都绿了孩子们在草地上放风筝老人坐着晒太阳"
    texts = ["Menu\nChapter one\n" + chinese, "Home\nChapter two\n \nMenu", chinese.replace("绿", "黄") + "\nChapter  one", chinese]
    texts += ["Internationalization considerations", "Internationalization requirements", "https://example.org/a/long/path", "https://example.org/another/path"]
    got = line_duplicates.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {tuple(r) for r in got} == {(1, 3, 0, 0, 0), (2, 0, 0, 2, 1), (2, 1, 0, 1, 0), (3, 0, 0, 2, 0), (5, 0, 4, 0, 1)}


def test_line_edits_against_brute_force(spark):
    choice = random.Random(3).choice
    lines = sorted({" ".join(choice("ab") for _ in range(choice([5, 6, 7]))) for _ in range(60)})
    random.Random(4).shuffle(lines)

    def one_edit(a, b):
        shorter, longer = sorted((a.split(), b.split()), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(shorter, longer)) == 1
        return any(longer[:k] + longer[k + 1 :] == shorter for k in range(len(longer)))

    want = {k: next(j for j in range(k) if one_edit(lines[j], lines[k])) for k in range(len(lines)) if any(one_edit(lines[j], lines[k]) for j in range(k))}
    got = line_duplicates.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.kept_doc_id for r in got} == want


def test_benchmark_passages(spark, docs, none):
    passage = " ".join(LONG.split()[30:50])
    items = spark.createDataFrame([(1, passage.upper()), (2, "One, two!"), (3, None), (4, "?")], "item_id int, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, items).collect()}
    assert (got[1].n_hit, got[1].items, got[1].contaminated) == (20, ["1"], True)
    assert (got[7].n_hit, got[7].items) == (2, ["2"]) and got[4].n_words == got[5].n_words == 0
    assert not got[10].contaminated
    assert passage not in decontamination.cut_passages(docs, items).where("doc_id = 1").first().text
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.where("doc_id in (1, 7)").count() == 0
    assert clean.where("doc_id in (4, 5, 10)").count() == 3
    assert decontamination.benchmark_hits(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(none, items).count() == 0


def test_large_benchmarks_take_several_passes(docs, monkeypatch):
    items = docs.where("doc_id in (1, 7, 11)").select(F.col("doc_id").alias("item_id"), "text")
    once = sorted(decontamination.benchmark_hits(docs, items).collect(), key=str)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 900)
    assert sorted(decontamination.benchmark_hits(docs, items).collect(), key=str) == once


def test_personal_data_in_learned_contexts(spark, none):
    # Invented people and numbers.
    rows = [(k, f"Please write to person{k}@example.org or call me at +1 (555) 010-{1000 + k}.") for k in range(30)]
    rows += [(100, "You may call me at 555 010 7777 today."), (101, "Totals 555 010 7777 8 in stock, part 12345678."), (102, None)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [s.kind for s in got[0].base] == [0, 3] and got[0].spans == got[0].base
    assert [rows[30][1][s.start : s.end] for s in got[100].spans] == ["555 010 7777"] and got[100].base == []
    assert got[102].spans == [] and personal_data.find_personal_data(none).count() == 0


def test_spelt_out_addresses_in_any_case():
    # Invented addresses.
    for text in ("Contact jane.doe AT example DOT com", "Contact jane.doe [AT] example [DOT] com", "Contact jane.doe At example.com"):
        assert [(m["kind"], m["seed"], m["identifier"]) for m in personal_data.mentions(text)] == [(0, False, "jane.doe@example.com")]


def test_phone_number_before_a_long_dot_leader():
    # An invented number.
    text = "Office +1 555 010 1234 " + "." * 1200 + " 17"
    assert personal_data.fixed_forms(text) == [(7, 3, len(text))]
    assert personal_data.fixed_forms("+" + "1" * 1200) == []


def test_fixed_forms_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    choice = random.Random(5).choice
    for _ in range(3000):
        text = "".join(choice(["a@b.c", "@", ".", "x", "_", "1.2.3.4", " ", "-"]) for _ in range(8))
        assert [(a, b) for a, k, b in personal_data.fixed_forms(text) if k == 0] == [m.span() for m in email.finditer(text)]


def test_classifiers_on_held_out_texts(spark, sf01, none):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = language.identify_languages(documents, language.fit_language_model(documents.where(~held_out)))
    right = found.where(held_out).join(documents, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = quality.score_quality(documents, quality.fit_quality_model(documents, labels.where(~held_out)))
    means = dict(scored.where(held_out).join(labels, "doc_id").groupBy("quality").agg(F.avg("score")).collect())
    assert means[1] > 0.8 and means[0] < 0.5
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id bigint, text string")
    assert {r.lang_pred for r in language.identify_languages(odd, language.fit_language_model(documents)).collect()} == {"und"}
    assert language.fit_language_model(none) is None and quality.fit_quality_model(none, labels) is None
    assert quality.score_quality(odd, None).count() == 3 and language.keep_identified(odd, None).count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(k, prose(k, 20), "en") for k in range(3000)] + [(k, "καλημέρα σε όλους τους φίλους", "el") for k in range(3000, 3003)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_language_model(labelled, sample_texts=100)
    assert model.languages == ["el", "en"]
    found = language.identify_languages(labelled.where("doc_id >= 2990"), model).collect()
    assert {r.doc_id for r in found if r.lang_pred == "el"} == {3000, 3001, 3002}


def test_fingerprints_of_changed_texts(spark):
    rows = [(1, LONG, LONG[:900] + prose(9, 50), 2), (2, prose(8, 100), prose(8, 100), 1), (3, None, "", 1), (4, "!!", "zebra", 99)]
    got = {r.doc_id: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id bigint, text string, edited_text string, next_id bigint")).collect()}
    assert 0.4 < got[1].near_edited < 1 and got[1].near_next < 0.05
    assert got[2].fingerprint == got[2].edited_fingerprint and got[2].near_edited == 1
    assert (got[3].near_edited, got[3].n_chars, got[4].near_edited, got[4].near_next) == (1, 0, 0, 0)
    assert got[1].edited_sha256 == hashlib.sha256(rows[0][2].encode()).hexdigest()


def test_audit_finds_the_damaged_records(spark):
    rows = [(f"a{k % 2}", k, prose(k, 300)) for k in range(200)] + [("empty", 1, None), ("empty", 1, None)]
    whole = spark.createDataFrame(rows, "archive string, record_no bigint, content string")
    # Deliberate damage: one letter, and one record lost at the end of an archive.
    worn = whole.withColumn("content", F.when(F.col("record_no") == 77, F.overlay("content", F.lit("#"), F.lit(5))).otherwise(F.col("content"))).where("record_no < 199")
    got = sorted((r.archive, r.damage) for r in fixity.audit_replicas(whole, worn).collect())
    assert got == [("a1", "changed"), ("a1", "missing")]
    assert fixity.audit_replicas(whole, whole).count() == 0
    assert fixity.audit_replicas(whole.limit(0), whole.limit(0)).count() == 0
