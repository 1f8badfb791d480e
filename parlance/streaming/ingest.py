"""Continuous telemetry ingest.

Lines are read as a stream in arrival order. Each micro-batch is validated,
reduced to first valid arrivals, anti-joined against the initial stored logs
and every earlier micro-batch's output, and written to its own batch folder
(logs, audit rows, receipts, quarantine). A micro-batch that runs again
after a failure skips the folders its earlier attempt committed, rewrites
only its own uncommitted ones and reads only earlier batches, so restarts
neither lose nor repeat rows. A request id is stored once however
late its resend arrives, because the anti-join covers all earlier output,
not a watermark window.

Ids follow the batch job's rule, ``base_id + arrival_seq - base_seq``: the
base id is one above the initial stored maximum and the base seq is the first
micro-batch's smallest arrival seq, both persisted with the output.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import ingest as ops
from parlance.session import materialize
from parlance.sources.lines import in_arrival_order, with_places
from parlance.sources.tables import SCHEMAS, path_exists


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(path)


def _batches_before(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", batch BIGINT").parquet(folder)
    return rows.filter(F.col("batch") < F.lit(batch_id)).drop("batch")


class IngestSink:
    """``foreachBatch`` target writing logs, audit rows, receipts and
    rejected lines under ``out``, one ``batch=<id>`` folder per micro-batch."""

    def __init__(self, spark: SparkSession, out: str, initial_logs: DataFrame, initial_audit: DataFrame):
        self.out = out
        self.initial_logs = initial_logs
        self.initial_audit = initial_audit
        self.base_file = os.path.join(out, "_base")

    def _bases(self, spark: SparkSession, batch: DataFrame) -> tuple[int, int, int]:
        if path_exists(spark, os.path.join(self.base_file, "_SUCCESS")):
            b = json.loads(spark.read.text(self.base_file).first().value)
            return b["log_id"], b["audit_id"], b["seq"]
        row = batch.agg(F.min("arrival_seq").alias("s")).first()
        log_id = self.initial_logs.agg(ops.id_base(self.initial_logs).alias("b")).first()["b"]
        audit_id = self.initial_audit.agg(ops.id_base(self.initial_audit).alias("b")).first()["b"]
        b = {"log_id": int(log_id), "audit_id": int(audit_id), "seq": int(row["s"])}
        _write_text(spark, self.base_file, json.dumps(b))
        return b["log_id"], b["audit_id"], b["seq"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        batch = batch.persist()
        log_id, audit_id, base_seq = self._bases(spark, batch)
        logs_dir, audit_dir = os.path.join(self.out, "logs"), os.path.join(self.out, "audit")
        earlier = _batches_before(spark, logs_dir, batch_id, SCHEMAS["inference_logs"])
        stored = self.initial_logs.select("request_id").unionByName(earlier.select("request_id"))
        parsed = ops.parse_payloads(batch)
        fresh = ops.new_arrivals(parsed, stored)
        seq = spark.createDataFrame([(base_seq,)], "_base_seq long")
        logs = ops.log_rows(ops.assign_ids(fresh, spark.createDataFrame([(log_id,)], "_base_id long"), seq))
        audit = ops.audit_rows(ops.assign_ids(fresh, spark.createDataFrame([(audit_id,)], "_base_id long"), seq))
        for name, df in (
            ("logs", logs),
            ("audit", audit),
            ("receipts", ops.ingest_receipts(parsed)),
            ("quarantine", ops.rejected_lines(parsed)),
        ):
            folder = os.path.join(self.out, name, f"batch={batch_id}")
            if path_exists(spark, os.path.join(folder, "_SUCCESS")):
                continue
            # An uncommitted folder can only be this batch's own earlier attempt.
            df.write.mode("overwrite").parquet(folder)
        batch.unpersist()


def start_stream_ingest(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                        initial_logs: DataFrame, initial_audit: DataFrame, available_now: bool = True):
    """Start the ingest over a streaming DataFrame of raw lines
    (``arrival_seq``, ``arrived_at``, ``body``)."""
    writer = lines.writeStream.foreachBatch(IngestSink(spark, out, initial_logs, initial_audit)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_output(spark: SparkSession, out: str, name: str = "logs") -> DataFrame:
    """Rows the stream has appended so far to ``name`` (logs, audit, receipts, quarantine)."""
    schema = {
        "logs": SCHEMAS["inference_logs"],
        "audit": SCHEMAS["ingest_events"],
        "receipts": "arrival_seq BIGINT, request_id STRING, accepted BOOLEAN",
        "quarantine": "arrival_seq BIGINT, arrived_at TIMESTAMP, body STRING, reject_reason STRING",
    }[name]
    folder = os.path.join(out, name)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.schema(schema).parquet(folder).select(*columns)


class LineFilesSink:
    """``foreachBatch`` target for JSON-lines files: numbers each batch's lines
    in arrival order, after all lines of earlier batches, and hands them to an
    ``IngestSink``. The sizes of a batch's files are stored with the output,
    so a batch that runs again gets the same numbers."""

    def __init__(self, sink: IngestSink):
        self.sink = sink

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        sizes = os.path.join(self.sink.out, "files")
        earlier = _batches_before(spark, sizes, batch_id, "file STRING, size BIGINT")
        start = earlier.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        lines = materialize(lines)
        own = os.path.join(sizes, f"batch={batch_id}")
        if not path_exists(spark, os.path.join(own, "_SUCCESS")):
            # An uncommitted folder can only be this batch's own earlier attempt.
            lines.select(F.col("_file").alias("file"), F.col("_size").alias("size")).distinct().write.mode("overwrite").parquet(own)
        self.sink(in_arrival_order(lines, start), batch_id)


def start_stream_ingest_files(spark: SparkSession, path: str, out: str, checkpoint: str,
                              initial_logs: DataFrame, initial_audit: DataFrame,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """The continuous ingest over JSON-lines files of any size arriving under
    ``path``; ``max_files_per_trigger`` bounds a micro-batch."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sink = LineFilesSink(IngestSink(spark, out, initial_logs, initial_audit))
    writer = with_places(reader.text(path)).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
