"""Asking the weather and customer services, and storing what they answer.

Answers go into the stored response tables before anything is made of them.
Those tables begin with the landed responses, which are used where they lie.
"""

from __future__ import annotations

import itertools
import json
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from .feed import CUSTOMER_COLUMNS
from .http import Transport, fetch_by_key, service_source, urllib_transport
from .table_set import Change, TableSet
from .user_responses import add_new_records, customer_records


def _stored(change: Change, name: str, landed: DataFrame, folder: str) -> DataFrame:
    if change.read(name) is None:
        change.adopt(name, landed, folder)
    return change.read(name)


def refresh_weather(
    tables: TableSet, customers: DataFrame, landed: DataFrame, landed_folder: str, base_url: str, transport: Transport | None = None, tasks: int = 8
) -> DataFrame:
    """Look up the weather of every city of ``customers`` once and add the answers to the stored ``weather_responses``.

    Cities are told apart by their exact text, which follows ``base_url`` in a
    call. Failed answers are stored like others. Returns the new rows.
    """
    change = tables.change()
    last = _stored(change, "weather_responses", landed, landed_folder).agg(F.coalesce(F.max("request_id"), F.lit(0))).first()[0]
    change.replace("weather_answers", fetch_by_key(customers, "address_city", base_url, transport, partitions=tasks, tries=1))
    numbered = number_rows(change.read("weather_answers"), last + 1, "request_id")
    change.replace("new_weather_responses", numbered.withColumnRenamed("requested_key", "requested_city").select(*landed.columns))
    new = change.read("new_weather_responses")
    change.append("weather_responses", new)
    change.publish()
    return new


# Large rounds are dealt into so many tasks per core, as a task costs more than a call.
TASKS_PER_CORE = 4


class ServiceUnavailable(RuntimeError):
    """Pages didn't arrive, however often the service was asked."""


def _fetch_pages(change: Change, base_url: str, transport: Transport | None, pages_at_once: int, pages_per_task: int, most_rounds: int) -> None:
    """Every answer for the pages from 1 to the first empty one and some behind it, as table ``page_answers``."""
    spark = change.tables.spark
    source = service_source(transport or urllib_transport(), "customer_pages")
    spark.dataSource.register(source)
    page = F.regexp_extract("url", r"(\d+)$", 1).cast("bigint").alias("page")
    arrived = (F.col("status") < 400) & F.try_parse_json("body").isNotNull()

    def fetch(size: int, **which) -> DataFrame:
        per_task = max(pages_per_task, math.ceil(size / (TASKS_PER_CORE * spark.sparkContext.defaultParallelism)))
        return spark.read.format(source.name()).options(urls_per_task=per_task, **which).load()

    change.replace("page_answers", spark.createDataFrame([], "page bigint, requested_at timestamp_ntz, status int, body string, round int"))
    missing, following, ended, idle = [], 1, False, 0
    for this_round in itertools.count():
        wanted, answers = len(missing), []
        if missing:
            answers.append(fetch(len(missing), urls=json.dumps([f"{base_url}{n}" for n in missing])))
        if not ended:
            answers.append(fetch(pages_at_once, base_url=base_url, first=following, last=following + pages_at_once - 1))
            wanted, following, pages_at_once = wanted + pages_at_once, following + pages_at_once, 2 * pages_at_once
        change.append("page_answers", reduce(DataFrame.union, answers).select(page, "requested_at", "status", "body", F.lit(this_round).alias("round")))
        asked = change.read("page_answers").where(F.col("round") == this_round)
        seen = asked.groupBy("page").agg(F.bool_or(arrived).alias("arrived"), F.bool_or(arrived & (F.trim("body") == "[]")).alias("empty"))
        found = seen.agg(F.bool_or("empty").alias("empty"), F.sort_array(F.collect_list(F.when(~F.col("arrived"), F.col("page")))).alias("missing")).first()
        missing, ended = found["missing"], ended or found["empty"]
        if ended and not missing:
            return
        idle = idle + 1 if len(missing) == wanted else 0
        if idle == most_rounds:
            raise ServiceUnavailable(f"pages {missing[:5]} failed in {idle} rounds")


def refresh_customers(
    tables: TableSet,
    landed: DataFrame,
    landed_folder: str,
    base_url: str,
    transport: Transport | None = None,
    pages_at_once: int = 64,
    pages_per_task: int = 8,
    most_rounds: int = 10,
) -> DataFrame:
    """Fetch all pages of the customer service, store the answers, and add their records to the stored ``customer_feed``.

    A page's number, from 1, follows ``base_url``; an empty page ends them. They
    are fetched in rounds that double in size, each a job over all executors whose
    tasks take ``pages_per_task`` pages or, in large rounds, more.
    Pages that fail join the next round; ``most_rounds`` in which no page arrives
    end the run. All answers go to the stored ``user_responses``.
    Returns each customer record with its ``page`` and the ``calls`` that page took.
    """
    change = tables.change()
    last = _stored(change, "user_responses", landed, landed_folder).agg(F.coalesce(F.max("request_id"), F.lit(0))).first()[0]
    _fetch_pages(change, base_url, transport, pages_at_once, pages_per_task, most_rounds)
    change.replace("page_answers", number_rows(change.read("page_answers"), last + 1, "request_id"))
    answers = change.read("page_answers")
    change.append("user_responses", answers.select(*landed.columns))
    change.replace("received_customers", customer_records(answers, keep=["page"]))
    records = change.read("received_customers")
    change.append("customer_feed", add_new_records(records.drop("page"), change.read("customer_feed")))
    change.publish()
    calls = answers.groupBy("page").agg(F.count("*").alias("calls"))
    return records.join(calls, "page").select(*CUSTOMER_COLUMNS, "page", "calls")
