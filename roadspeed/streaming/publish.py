"""From polls to the message log: the publishing half of the live path.

Polls are landed first, since a fetch cannot be repeated.  Publishing reads the landed
polls as a stream and appends one message per successful poll to the log; failed polls go
to a table of their own.  All three are written by Spark's file sink, whose record of
committed batches keeps a batch that is repeated after a stop from being seen twice, also
by a stream that reads the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadspeed.operators import polls as P
from roadspeed.sinks.tables import ensure_folder


def _append(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    ensure_folder(rows.sparkSession, path)
    return (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_landing(polls: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every poll of the stream ``polls`` as it came."""
    return _append(polls, path, checkpoint, trigger)


def start_publishing(polls: DataFrame, log: str, checkpoint: str, trigger: dict | None = None,
                     keep: Sequence[str] = ()) -> StreamingQuery:
    """Append each successful poll to the message log: the body's bytes, under the poll's id and time."""
    return _append(P.poll_messages(polls, keep), log, checkpoint, trigger)


def start_failure_log(polls: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each poll that gives no message to the table of failed fetches, with the reason."""
    return _append(P.failed_fetches(polls), path, checkpoint, trigger)
