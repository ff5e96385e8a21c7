"""Polling JSON endpoints from the cluster.

``fetch_urls`` fetches every URL of a DataFrame on the executors and returns each
body as the bytes that came, with its status; checking the body belongs to the
consumer.  ``poll_endpoints`` does so once per period, as an unbounded stream.

Polls are numbered by the clock: poll ``n`` is the one due ``n`` periods after the
start of 1970.  The stream's offset is the number of the last poll, so a stream that
is stopped and restarted goes on with the next poll and repeats none.  Polls that came
due while it was stopped are missed, since an endpoint only gives its present state.

Fetches have a timeout and never raise: a failed fetch is a row with a NULL
status and the error text, so one dead endpoint cannot stop a poll.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlencode, urlsplit, urlunsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, fetched_at timestamp, http_status int, body binary, error string"
DEFAULT_TIMEOUT = 30.0
POLL_PERIOD_SECONDS = 1200
TOKEN_PARAMETER = "$$app_token"


def with_token(url: str, token: str | None) -> str:
    """``url`` with the caller's application token as a query parameter (web addresses only)."""
    parts = urlsplit(url)
    if not token or parts.scheme not in ("http", "https"):
        return url
    query = "&".join(q for q in (parts.query, urlencode({TOKEN_PARAMETER: token})) if q)
    return urlunsplit(parts._replace(query=query))


def fetch(url: str, timeout: float = DEFAULT_TIMEOUT, token: str | None = None) -> tuple:
    """GET ``url``; returns ``(url, fetched_at, status, body, error)``, never naming the token."""
    try:
        with urllib.request.urlopen(with_token(url, token), timeout=timeout) as resp:
            status, body, error = getattr(resp, "status", None) or 200, resp.read(), None
    except urllib.error.HTTPError as exc:
        status, body, error = exc.code, exc.read(), f"HTTP status {exc.code}"
    except Exception as exc:  # any transport failure becomes a row, not a task failure
        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if token:
            error = error.replace(with_token(url, token), url)
    return url, datetime.now(timezone.utc), status, body, error


def _fetched(urls: DataFrame, timeout: float, token: str | None) -> DataFrame:
    """Fetch the ``url`` of each row where it lies; the other columns stay in front."""
    columns = [c for c in urls.columns if c != "url"]
    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in urls.schema if f.name != "url")

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                found = [getattr(row, c) for c in columns] + list(fetch(row.url, timeout, token))
                out = pd.DataFrame([found], columns=[*columns, "url", "fetched_at", "http_status", "body", "error"])
                yield out.astype({"http_status": "Int64"})

    return urls.mapInPandas(fetch_batches, kept + FETCH_SCHEMA)


def fetch_urls(urls: DataFrame, timeout: float = DEFAULT_TIMEOUT, token: str | None = None,
               tasks: int | None = None) -> DataFrame:
    """Fetch column ``url`` of every row of ``urls``, spread over ``tasks`` tasks (by default all task slots)."""
    tasks = tasks or urls.sparkSession.sparkContext.defaultParallelism
    return _fetched(urls.repartition(tasks), timeout, token)


class _Slot(InputPartition):
    def __init__(self, poll: int, slot: int):
        super().__init__((poll, slot))
        self.poll, self.slot = poll, slot


class PollClockReader(DataSourceStreamReader):
    """One row ``(poll, slot)`` per slot for the latest poll that is due."""

    def __init__(self, options: dict):
        self.period = float(options["period"])
        self.slots = int(options["slots"])
        self.now = options.get("now")

    def _due(self) -> int:
        return int(float(self.now if self.now is not None else time.time()) // self.period)

    def initialOffset(self) -> dict:
        return {"poll": self._due() - 1}

    def latestOffset(self) -> dict:
        return {"poll": self._due()}

    def partitions(self, start: dict, end: dict) -> list[_Slot]:
        return [_Slot(end["poll"], slot) for slot in range(self.slots)] if end["poll"] > start["poll"] else []

    def read(self, partition: _Slot) -> Iterator[tuple]:
        yield partition.poll, partition.slot

    def commit(self, end: dict) -> None:
        return None


class PollClock(DataSource):
    @classmethod
    def name(cls) -> str:
        return "roadspeed_poll_clock"

    def schema(self) -> str:
        return "poll long, slot int"

    def streamReader(self, schema) -> PollClockReader:
        return PollClockReader(self.options)


def poll_endpoints(spark: SparkSession, endpoints: DataFrame, period: float = POLL_PERIOD_SECONDS, token: str | None = None,
                   timeout: float = DEFAULT_TIMEOUT, slots: int | None = None, now: float | None = None) -> DataFrame:
    """Every ``url`` of ``endpoints`` polled once per ``period`` seconds, as an unbounded stream.

    URLs are dealt to ``slots`` tasks by a hash.  Each row has a ``poll_id`` made from the
    URL and the poll's number, so a repeated read of one poll gives the same ids.  ``now``
    (seconds since 1970) stands in for the clock when past polls are replayed.
    """
    spark.dataSource.register(PollClock)
    slots = slots or spark.sparkContext.defaultParallelism
    clock = spark.readStream.format(PollClock.name()).option("period", str(period)).option("slots", str(slots))
    if now is not None:
        clock = clock.option("now", str(now))
    dealt = endpoints.select("url").distinct().withColumn("slot", F.pmod(F.xxhash64("url"), F.lit(slots)).cast("int"))
    due = clock.load().join(dealt, "slot").select(F.xxhash64("url", "poll").alias("poll_id"), "poll", "url")
    return _fetched(due, timeout, token)
