from skysales.llm.key_filter import with_possible_keys


def test_every_wanted_key_stays_and_most_others_go(spark):
    rows = spark.range(200_000).withColumnRenamed("id", "key")
    wanted = rows.where("key % 10 = 3")
    found = with_possible_keys(rows, "key", wanted)
    assert found.columns == ["key"]
    assert found.join(wanted, "key", "left_semi").count() == 20_000
    assert found.count() < 20_000 + 180_000 / 10


def test_no_wanted_keys_and_missing_keys(spark):
    rows = spark.createDataFrame([(1,), (None,)], "key long")
    assert with_possible_keys(rows, "key", rows.limit(0)).count() == 0
    assert [r.key for r in with_possible_keys(rows, "key", rows).collect()] == [1]
