"""Fetching records from an HTTP service as a distributed job.

Any function ``(url) -> (status, body)`` can be the transport; the default uses
the standard library with a timeout. Two ways lead to it:

* ``fetch_by_key`` calls a service once per distinct key of a table, in a
  bounded number of tasks.
* ``service_source`` makes a Spark data source out of a transport. Its rows are
  the answers to a list of URLs, with a partition for every URL or every few.

Both give raw answers, failed ones included, and call the service whenever
their result is computed. Write the answers to a table before anything else
reads them. A task that is lost and run again repeats its calls.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Transport = Callable[[str], tuple[int, str | None]]


def build_request_url(base: str, key: Column) -> Column:
    """``base`` followed by the URL-encoded key. Credentials belong in the transport, never in a column."""
    return F.concat(F.lit(base), F.url_encode(key))


def urllib_transport(timeout: float = 10.0, headers: dict[str, str] | None = None) -> Transport:
    """A transport over the standard library with a per-call timeout."""

    def call(url: str) -> tuple[int, str | None]:
        req = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return err.code, body

    return call


# Answers after which another try may succeed; 599 stands for no answer at all.
RETRY_STATUS = (429, 500, 502, 503, 504, 599)
NO_ANSWER = 599


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def calls(transport: Transport, urls: Iterable[str], tries: int, backoff: float) -> Iterator[tuple[str, dt.datetime, int, str | None]]:
    """Every answer with its URL and time. URLs that need another try get it after all others, up to ``tries``.

    So the pause before another try is made once for all of them.
    """
    for attempt in range(tries):
        if attempt:
            time.sleep(backoff * 2 ** (attempt - 1))
        again = []
        for url in urls:
            at = _now()
            try:
                status, body = transport(url)
            except OSError:
                status, body = NO_ANSWER, None
            yield url, at, status, body
            if status in RETRY_STATUS:
                again.append(url)
        if not again:
            return
        urls = again


RESPONSE_SCHEMA = "requested_key string, url string, status int, body string, requested_at timestamp_ntz"


def fetch_by_key(
    keys: DataFrame,
    key_col: str,
    base_url: str,
    transport: Transport | None = None,
    partitions: int = 8,
    tries: int = 3,
    backoff: float = 0.5,
) -> DataFrame:
    """The last answer for every distinct non-null key, asked for in ``partitions`` tasks."""
    call = transport or urllib_transport()
    distinct = keys.select(F.col(key_col).cast("string").alias("requested_key")).where(F.col("requested_key").isNotNull()).distinct()
    requests = distinct.repartition(partitions, "requested_key").select("requested_key", build_request_url(base_url, F.col("requested_key")).alias("url"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            last = {url: answer for url, *answer in calls(call, batch["url"], tries, backoff)}
            answers = pd.DataFrame([last[url] for url in batch["url"]], columns=["requested_at", "status", "body"])
            yield batch.reset_index(drop=True).join(answers)[["requested_key", "url", "status", "body", "requested_at"]]

    return requests.mapInPandas(fetch, RESPONSE_SCHEMA)


class _Urls(InputPartition):
    """URLs that begin alike; the ends may be a range of numbers."""

    def __init__(self, base: str, ends: Sequence):
        self.base, self.ends = base, ends


def service_source(transport: Transport, format_name: str = "http_service") -> type[DataSource]:
    """A data source over ``transport``, to be registered with ``spark.dataSource.register``.

    Options: ``urls``, a JSON array, or ``base_url`` with ``first`` and ``last``,
    the numbers that follow it; ``urls_per_task``, 1 by default; ``tries`` and
    ``backoff`` in seconds for answers that may succeed later. There is a row for
    every call, so a URL that needed three tries has three.
    """

    class Reader(DataSourceReader):
        def __init__(self, options):
            numbered = "base_url" in options
            self.base = options["base_url"] if numbered else ""
            self.ends = range(int(options["first"]), int(options["last"]) + 1) if numbered else json.loads(options["urls"])
            self.size = int(options.get("urls_per_task", 1))
            self.tries, self.backoff = int(options.get("tries", 3)), float(options.get("backoff", 0.5))

        def partitions(self):
            return [_Urls(self.base, self.ends[k : k + self.size]) for k in range(0, len(self.ends), self.size)]

        def read(self, partition):
            yield from calls(transport, (f"{partition.base}{end}" for end in partition.ends), self.tries, self.backoff)

    class Service(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return "url string, requested_at timestamp_ntz, status int, body string"

        def reader(self, schema):
            return Reader(self.options)

    return Service
