"""Resampling, chat templates and the audit of sources against brute force; all rows are made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from pyspark.sql import functions as F
from skysales.llm import chat, jobs, perfect_hash, resampling, source_divergence
from skysales.llm.scratch import Scratch

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, source string, score string, row string, segment int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("Alpha beta gamma2 Äpfel ähnlich zeta, eta. theta-iota Kappa 7 λόγος".split()) for _ in range(words))


TEXTS = [(i, prose(i, 5 + 7 * (i % 9)), ["en", "de", None][i % 3], [None, "a", "b", "é"][i % 4]) for i in range(120)]
TEXTS += [(200, None, "en", "a"), (201, "", "en", "silent"), (202, "alpha " * 400_000, "en", "a"), (203, "x", "fr", "b"), (204, None, "fr", "c"), (7, prose(7, 54), "de", "é")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "s", "r", 1) for row in TEXTS], SCHEMA).repartition(5).cache()


def test_resampling_equals_a_plain_sort(spark, docs):
    target = ["beta ÄPFEL beta gamma2", None, "zeta"]

    def buckets(text):
        return [crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))]

    all_words, wanted = Counter(b for _, text, *_ in TEXTS for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (all_words.total() + 10_000) / ((n + 1) * (wanted.total() + 10_000)))) for b, n in all_words.items()}
    expected = []
    for doc_id, text, *_ in TEXTS:
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        share = (int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
    large = sorted((row for row in expected if row[1] >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(large[: 30 * len(large) // 100], 1):
        row[4] = rank
    drawn = resampling.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert sorted(map(tuple, drawn.collect()), key=str) == sorted(map(tuple, expected), key=str)


def test_rows_of_one_score_and_id_are_ranked_in_many_segments(spark):
    rows = spark.range(5_000).select(F.lit(3).alias("below"), F.lit(None).cast("bigint").alias("doc_id"), F.col("id").alias("row")).repartition(6)
    ranked = resampling.rank_rows(rows, 4_000, 5_000, Scratch(spark)).collect()
    assert {r["row"]: r["rank"] for r in ranked} == {k: k + 1 if k < 4_000 else None for k in range(5_000)}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert resampling.draw_like_target(none, none).count() == 0
    assert source_divergence.audit_sources(none).count() == 0
    assert {r["weight"] for r in resampling.draw_like_target(docs.where("text is null"), none).collect()} == {0}
    assert chat.format_turns(spark.createDataFrame([], f"conv_id bigint, part bigint, record {chat.RECORD.simpleString()}")).count() == 0


CONTROL = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "<", "|", "\\", "", "a\nb 🙂"]


def test_every_layout_gives_its_turns_back(spark):
    records = [
        {"system": "be kind", "prompt": CONTROL[0], "completion": CONTROL[1]},
        {"instruction": "add", "input": "1, 2", "output": "3"},
        {"messages": [{"role": "user|<|im_sep|>\n", "content": text} for text in CONTROL] + [{"role": None, "content": None}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": CONTROL[2]}, {"from": "tool", "value": None}]},
        {"prompt": "asked twice", "instruction": "of two layouts"},
        {},
    ]
    expected = [
        [("system", "be kind", None), ("user", CONTROL[0], None), ("assistant", CONTROL[1], CONTROL[1])],
        [("user", "add\n\n1, 2", None), ("assistant", "3", "3")],
        [("user|<|im_sep|>\n", text, None) for text in CONTROL] + [("", "", None)],
        [("user", "hi", None), ("assistant", CONTROL[2], CONTROL[2]), ("tool", "", None)],
        [],
        [],
    ]
    made = spark.createDataFrame([(9, k, r) for k, r in enumerate(records)], f"conv_id bigint, part bigint, record {chat.RECORD.simpleString()}")
    formatted = chat.format_turns(made)
    assert all(r["formatted"].count("<|") == 3 for r in formatted.collect())
    back = defaultdict(list)
    for r in chat.read_turns(formatted).orderBy("part", "position").collect():
        back[r["part"]].append((r["role"], r["text"], r["learned"]))
    assert [back[k] for k in range(len(records))] == expected
    assert {r["shape"]: r["records"] for r in chat.unknown_layouts(made).collect()} == {"instruction prompt": 1, "": 1}

    (digest,) = jobs.formatted_conversations(made).collect()
    turns = [turn for part in expected for turn in part]
    learned = "".join(text or "" for *_, text in turns)
    assert (digest["n_turns"], digest["loss_chars"]) == (len(turns), len(learned))
    assert digest["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text, _ in turns).encode()).hexdigest()
    assert digest["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert digest["formatted_chars"] == sum(len(r["formatted"]) for r in formatted.collect())


def test_perfect_hash_is_minimal_and_knows_strangers():
    strings = [str(k).encode() for k in range(20_000)] + [b""]
    found = perfect_hash.PerfectHash(strings)
    assert sorted(found.find(strings)) == list(range(len(strings)))
    assert set(found.find([f"-{k}".encode() for k in range(20_000)])) == {-1}
    assert list(perfect_hash.PerfectHash([]).find([b"a"])) == [-1]


@pytest.mark.parametrize("small_parts", [False, True])
def test_sources_equal_brute_force(spark, docs, monkeypatch, small_parts):
    if small_parts:  # many shards, passes and blocks, and counts handed on in between
        monkeypatch.setattr(source_divergence, "SHARD_BYTES", 60)
        monkeypatch.setattr(source_divergence, "PASS_BYTES", 1)
        monkeypatch.setattr(source_divergence, "COMPARED_COUNTS", 10)
        monkeypatch.setattr(source_divergence, "HELD_ENTRIES", 1)
    holders, uses = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in TEXTS:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        holders[lang or ""].update(set(words))
        uses[lang or "", source or ""].update(words)
    expected = set()
    for lang, documents in holders.items():
        terms = [term for term, n in documents.items() if n >= 10]
        own = {source: found for (of, source), found in uses.items() if of == lang}

        def rates(found):
            return [1 + 10**9 * (found[t] + 2) // (sum(found[t] for t in terms) + 2 * len(terms)) for t in terms]

        usual, rate = rates(sum(own.values(), Counter())), {source: rates(found) for source, found in own.items()}
        for source in own:
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(rate[source], rate[other])), other.encode()) for other in own if other != source]
            top = [(-((p - q) ** 2 // (p + q)), t.encode()) for t, p, q in zip(terms, rate[source], usual) if own[source][t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(top)[:10])):
                expected |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    assert {tuple(r) for r in source_divergence.audit_sources(docs).collect()} == expected
