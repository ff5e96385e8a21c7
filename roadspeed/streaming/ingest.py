"""Live ingest: the message log, read as a stream, into main.

Each micro-batch is written with ``foreachBatch`` into load-scoped partitions
of three tables: accepted readings to main, rejected messages and records to
the live reject table, and one audit row per delivered message.  The batch's
totals follow in a fourth table, so a broken feed shows as soon as a batch ends.  The
partition name combines a key of the checkpoint with the batch id, so a batch
replayed after a failure (written, but not yet committed to the checkpoint)
replaces its own earlier output: restarts add no duplicates and lose nothing.

Main's other writers (the backfill) own other partitions, and rows from all
writers are visible to plain Parquet readers of main.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from roadspeed.operators import feed, recovery
from roadspeed.plans.backfill import Warehouse
from roadspeed.schemas import AUDIT, MAIN, MAIN_COLUMNS, MESSAGE_LOG, REJECTS
from roadspeed.sinks import tables

AUDIT_TABLE = "live_audit"
REJECT_TABLE = "live"
TOTALS_TABLE = "live_totals"

TOTALS = T.StructType([T.StructField(name, T.LongType()) for name in
                       ("batch_id", "deliveries", "rejected_messages", "loaded", "rejected")])


def audit_totals() -> list[Column]:
    """What a batch read, rejected and loaded, from its audit rows."""
    return [F.count(F.lit(1)).alias("deliveries"), F.count_if(~F.col("message_ok")).alias("rejected_messages"),
            F.sum("loaded").alias("loaded"), F.sum(F.when(F.col("message_ok"), F.col("rejected"))).alias("rejected")]


def read_message_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log (a folder or glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(MESSAGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_key(checkpoint: str) -> str:
    """A stable key of a checkpoint, naming the load partitions of its batches."""
    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]


def live_load_id(checkpoint: str, batch_id: int) -> str:
    return f"live-{stream_key(checkpoint)}-{batch_id:012d}"


@dataclass
class IngestBatchWriter:
    """The ``foreachBatch`` function of live ingest.

    ``after_write`` runs after a batch's tables are written and before the
    batch is committed; it exists so that a stop at that point can be
    exercised.
    """

    wh: Warehouse
    checkpoint: str
    after_write: Callable[[int], None] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        load_id = live_load_id(self.checkpoint, batch_id)
        # The audit tells which messages hold readings or rejects, so no other message is parsed for them.
        audited = feed.message_audit(batch.select("message_id", "value"), keep_value=True).persist()
        try:
            tables.write_load(feed.accepted_readings(audited.where("loaded > 0")), self.wh.main, load_id)
            tables.write_load(feed.record_rejects(audited.where("rejected > 0")), self.wh.rejects(REJECT_TABLE), load_id)
            totals = Observation()
            audit = audited.select("message_id", "message_ok", "loaded", "rejected").observe(totals, *audit_totals())
            tables.write_load(audit, self.wh.path(AUDIT_TABLE), load_id)
            found = {name: value or 0 for name, value in totals.get.items()}
            row = batch.sparkSession.createDataFrame([{"batch_id": batch_id} | found], TOTALS)
            tables.write_load(row.coalesce(1), self.wh.path(TOTALS_TABLE), load_id)
        finally:
            audited.unpersist()
        if self.after_write is not None:
            self.after_write(batch_id)


def prepare_tables(spark: SparkSession, wh: Warehouse) -> None:
    tables.ensure_table(spark, wh.main, MAIN)
    tables.ensure_table(spark, wh.rejects(REJECT_TABLE), REJECTS)
    tables.ensure_table(spark, wh.path(AUDIT_TABLE), AUDIT)
    tables.ensure_table(spark, wh.path(TOTALS_TABLE), TOTALS)


def start_live_ingest(spark: SparkSession, log_path: str, wh: Warehouse, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None,
                      after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the ingest stream.  ``trigger`` is passed to ``DataStreamWriter.trigger``
    (for example ``{"processingTime": "20 minutes"}`` or ``{"availableNow": True}``)."""
    prepare_tables(spark, wh)
    writer = IngestBatchWriter(wh, checkpoint, after_write)
    stream = read_message_log(spark, log_path, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def live_main_rows(spark: SparkSession, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Main's rows written by the stream of ``checkpoint``."""
    prefix = f"live-{stream_key(checkpoint)}-"
    main = tables.read_table(spark, wh.main, MAIN, keep_load_id=True)
    return main.where(F.col(tables.LOAD_ID).startswith(prefix)).drop(tables.LOAD_ID)


def live_table_rows(spark: SparkSession, wh: Warehouse, checkpoint: str, name: str,
                    schema) -> DataFrame:
    prefix = f"live-{stream_key(checkpoint)}-"
    df = tables.read_table(spark, wh.path(name), schema, keep_load_id=True)
    return df.where(F.col(tables.LOAD_ID).startswith(prefix)).drop(tables.LOAD_ID)


RECOVERED = T.StructType([T.StructField("message_id", T.LongType()), T.StructField("pos", T.IntegerType()), *MAIN.fields])


def quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The live quarantine, each row with ``recovered``: whether its record has reached main since."""
    tables.ensure_table(spark, wh.rejects("recovered"), RECOVERED)
    done = tables.read_table(spark, wh.rejects("recovered"), RECOVERED).select("message_id", "pos", F.lit(True).alias("recovered"))
    rejects = tables.read_table(spark, wh.rejects(REJECT_TABLE), REJECTS)
    return rejects.join(done, ["message_id", "pos"], "left").withColumn("recovered", F.coalesce("recovered", F.lit(False)))


def reload_rejects(spark: SparkSession, wh: Warehouse, lookup: DataFrame) -> DataFrame:
    """Bring quarantined records into main whose region attributes the lookup can supply.

    Records are first noted as recovered, with their rows of main, and then appended to main
    from that note.  A run that stops in between is completed by the next one; no record is
    recovered twice.  Returns all records recovered so far.
    """
    open_rejects = quarantine(spark, wh).where(~F.col("recovered")).drop("recovered")
    tables.write_load(recovery.recoverable_records(open_rejects, lookup), wh.rejects("recovered"), f"recovered-{uuid.uuid4().hex}")
    for load_id in sorted(tables.load_ids(spark, wh.rejects("recovered")) - tables.load_ids(spark, wh.main)):
        noted = tables.read_table(spark, wh.rejects("recovered"), RECOVERED, load_ids=[load_id])
        tables.write_load(noted.select(*MAIN_COLUMNS), wh.main, load_id)
    return tables.read_table(spark, wh.rejects("recovered"), RECOVERED)


class StreamFailed(RuntimeError):
    """A stream stopped with an error."""


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise ``StreamFailed`` on error."""
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        raise StreamFailed(str(exc)) from exc
    exc = query.exception()
    if exc is not None:
        raise StreamFailed(str(exc))
