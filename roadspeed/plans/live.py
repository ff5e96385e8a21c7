"""The live path as a whole: poll the endpoints, publish each response, ingest the message log.

Each part is a stream with its own checkpoint, so each can be stopped and restarted alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadspeed.plans.backfill import Warehouse
from roadspeed.sources import endpoint
from roadspeed.streaming import ingest, publish


@dataclass(frozen=True)
class LivePath:
    """The tables and checkpoints of one live path under one root."""

    root: str

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(f"{self.root}/tables")

    def checkpoint(self, part: str) -> str:
        return f"{self.root}/checkpoints/{part}"

    def start(self, spark: SparkSession, polls: DataFrame, trigger: dict | None = None,
              after_write: Callable[[int], None] | None = None) -> list[StreamingQuery]:
        """Publish the stream ``polls`` and ingest the log that this fills.

        Without a ``trigger``, each stream is started once the one before it has read everything there is.
        """
        log = f"{self.root}/message_log"
        parts = [publish.start_publishing(polls, log, self.checkpoint("publish"), trigger),
                 publish.start_failure_log(polls, f"{self.root}/failed_fetches", self.checkpoint("failures"), trigger)]
        if trigger is None:
            for query in parts:
                ingest.run_to_end(query)
        return [*parts, ingest.start_live_ingest(spark, log, self.warehouse, self.checkpoint("ingest"), trigger,
                                                 after_write=after_write)]

    def start_polling(self, spark: SparkSession, endpoints: DataFrame, token: str | None = None,
                      period: float = endpoint.POLL_PERIOD_SECONDS, trigger: dict | None = None,
                      now: float | None = None) -> list[StreamingQuery]:
        """Poll every ``url`` of ``endpoints`` once per period, and carry the responses through to main.

        For production, pass ``trigger={"processingTime": "20 minutes"}``.
        """
        landed = f"{self.root}/polls"
        responses = endpoint.poll_endpoints(spark, endpoints, period, token, now=now)
        landing = publish.start_landing(responses, landed, self.checkpoint("polls"), trigger)
        if trigger is None:
            ingest.run_to_end(landing)
        polls = spark.readStream.schema(responses.schema).parquet(landed)
        return [landing, *self.start(spark, polls, trigger)]

    def readings(self, spark: SparkSession) -> DataFrame:
        """The rows that this path has added to main."""
        return ingest.live_main_rows(spark, self.warehouse, self.checkpoint("ingest"))
