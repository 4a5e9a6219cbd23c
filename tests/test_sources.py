"""Raw CSV files and keyed HTTP lookups, without a network."""

import json
import os

from skysales.sources.csv_lines import read_sales_csv_files
from skysales.sources.http import fetch_by_key, service_source
from tests.builders import new_folder


def test_csv_files_split_into_kept_and_rejected(spark):
    folder = new_folder()
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("order_id,customer_id,product_id,quantity,price,order_date\n")
        f.write("1,2,3,4,5.50,2023-01-02\n")
        f.write("\n")
        f.write("2,2,3,4,6.00\n")
        f.write("3,2,3,4,7.00,2023-01-02,promo\n")
        f.write("4,x,3,4,7.00,2023-01-02\n")
        f.write(" 5 , 2 , 3 , 4 , 8.00 , 2023-01-03 \n")
    kept, rejected = read_sales_csv_files(spark, folder)
    ids = sorted(r["order_id"] for r in kept.collect())
    assert ids == [1, 2, 5]
    assert kept.where("order_id = 2").first()["order_date"] is None
    assert sorted(r["line"] for r in rejected.collect()) == ["3,2,3,4,7.00,2023-01-02,promo", "4,x,3,4,7.00,2023-01-02"]
    assert kept.select("order_id").count() == 3


def test_fetch_calls_once_per_key(spark):
    log = os.path.join(new_folder(), "calls")

    def fake(url):
        # Made-up service answers for the test: one city is unknown, one answers at the second call.
        city = url.rsplit("q=", 1)[1]
        with open(log, "a+") as calls:
            calls.write(f"{city}\n")
            calls.seek(0)
            if city == "Busy" and calls.read().count("Busy") == 1:
                return 429, None
        return (404, json.dumps({"cod": "404"})) if city == "Nowhere" else (200, json.dumps({"name": city}))

    keys = spark.createDataFrame([("Alpha",), ("Alpha",), ("Beta City",), ("Nowhere",), ("Busy",), (None,)], "city string")
    path = os.path.join(new_folder(), "answers")
    fetch_by_key(keys, "city", "https://weather.example.test/current?q=", transport=fake, partitions=2, backoff=0.0).write.parquet(path)
    rows = {r["requested_key"]: r for r in spark.read.parquet(path).collect()}
    assert {key: r["status"] for key, r in rows.items()} == {"Alpha": 200, "Beta City": 200, "Nowhere": 404, "Busy": 200}
    assert rows["Beta City"]["url"].endswith("q=Beta+City")
    with open(log) as calls:
        assert sorted(calls.read().split("\n")[:-1]) == ["Alpha", "Beta+City", "Busy", "Busy", "Nowhere"]


def test_one_pause_serves_all_busy_urls_of_a_task(monkeypatch):
    pauses, seen = [], set()
    monkeypatch.setattr("skysales.sources.http.time.sleep", pauses.append)

    def service(url):
        if url in seen:
            return 200, url
        seen.add(url)
        return 429, None

    reader = service_source(service)({"base_url": "page-", "first": "1", "last": "50", "urls_per_task": "40"}).reader(None)
    pieces = reader.partitions()
    answers = [row for piece in pieces for row in reader.read(piece)]
    assert len(pieces) == len(pauses) == 2
    assert sorted(url for url, _, status, _ in answers if status == 200) == sorted(f"page-{n}" for n in range(1, 51))
    assert len(answers) == 100
