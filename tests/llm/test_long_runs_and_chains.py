"""Runs of common words, and lines that resemble each other in chains; all texts are made up for these tests."""

from pyspark.sql import functions as F
from skysales.llm import fingerprints, line_duplicates


def test_a_long_run_of_common_words_has_a_fingerprint(spark):
    texts = spark.createDataFrame([("the of and " * 40_000 + "last words",), ("",)], "text string")
    assert [r[0] for r in texts.select(F.size(fingerprints.fingerprint(F.col("text")))).collect()][1] == 0


def test_likeness_is_the_share_of_common_signatures(spark):
    row = spark.sql("select sequence(1, 100) a, sequence(1, 5) b, array_repeat(0, 0) none")
    got = row.select(*[fingerprints.likeness(F.col(x), F.col(y)) for x, y in ("ab", "aa", ("none", "none"), ("a", "none"))]).first()
    assert list(got) == [0.05, 1.0, 1.0, 0.0]


def test_only_lines_that_resemble_a_kept_line_go(spark):
    words = "one two three four five six seven eight".split()
    chain = [" ".join(["other"] * k + words[k:]) for k in range(7)]  # each a word apart from the next
    table = [f"wins in season number {k} of the league" for k in range(4)]
    docs = spark.createDataFrame([(1, "\n".join(chain)), (2, "\n".join(table)), (3, f"{table[2]}\n{chain[6]} nine\nshort\nshort")], "doc_id bigint, text string")
    left = {r["doc_id"]: r["text"].split("\n") for r in line_duplicates.drop_repeated_lines(docs).collect()}
    assert left[2] == table
    assert left[3][-1] == "short" and left[3].count("short") == 1 and table[2] not in left[3]
    assert left[1][0] == chain[0] and chain[1] not in left[1] and chain[6] in left[1]
