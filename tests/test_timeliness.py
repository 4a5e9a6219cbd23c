"""Late, replayed and repeated lines per file, and the age of attached weather, on rows made for the test."""

import datetime as dt

from skysales.plans.timeliness import late_lines_by_source_file, weather_lookup_freshness

DAY = dt.date(2023, 1, 10)


def at(day, hour=0):
    return dt.datetime(2023, 1, day, hour)


def test_late_and_replayed_lines(spark):
    schema = "customer_id bigint, order_id bigint, product_id bigint, quantity int, price decimal(12,2), order_date date, loaded_at timestamp_ntz, src_file string"
    rows = [
        (1, 1, 1, 1, None, DAY, at(12, 23), "a"),  # just on time
        (1, 1, 1, 1, None, DAY, at(12, 23), "a"),  # a repeat
        (1, 1, 1, 1, None, DAY, at(13), "b"),  # late and replayed
        (2, 2, 2, 2, None, None, at(20), "b"),  # no date: not late
    ]
    got = sorted(map(tuple, late_lines_by_source_file(spark.createDataFrame(rows, schema)).collect()))
    assert got == [("a", 2, 0, 0), ("b", 2, 1, 1)]


def test_freshness_counts_from_the_start_of_the_latest_order_day(spark):
    landed = spark.createDataFrame([("oslo", 1, "Oslo"), ("bern", 2, "Bern")], "requested_city string, request_id bigint, city string")
    responses = spark.createDataFrame([(1, at(9, 12)), (2, at(9))], "request_id bigint, requested_at timestamp_ntz")
    customers = spark.createDataFrame([(1, "Oslo"), (2, "bern")], "id bigint, address_city string")
    lines = spark.createDataFrame([(1, DAY), (1, dt.date(2023, 1, 2)), (2, DAY)], "customer_id bigint, order_date date")
    got = {r.requested_city: (r.latest_order_date, r.hours_apart) for r in weather_lookup_freshness(landed, responses, customers, lines).collect()}
    assert got == {"oslo": (DAY, -12.0), "bern": (None, None)}
