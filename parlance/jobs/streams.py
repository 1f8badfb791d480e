"""Streaming jobs run to completion over the tables under ``root``.

Each call streams the whole table through the continuous job (available-now
trigger) into fresh folders under the session's ``spark.checkpoint.dir`` and
returns what the stream wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parlance.session import scratch_path
from parlance.sources import read_table
from parlance.sources.tables import read_stream
from parlance.streaming import conversations as conv_stream
from parlance.streaming import dashboard as dash_stream
from parlance.streaming import hours
from parlance.streaming import ingest as ingest_stream


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_stream(spark, root, name)


def stream_ingest_telemetry(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-ingest")
    q = ingest_stream.start_stream_ingest(
        spark, _stream(spark, root, "telemetry_payloads"), os.path.join(work, "out"), os.path.join(work, "checkpoint"),
        read_table(spark, root, "inference_logs"), read_table(spark, root, "ingest_events"),
    )
    q.awaitTermination()
    return ingest_stream.stored_output(spark, os.path.join(work, "out"), "logs")


def stream_dashboard(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-dashboard")
    cells = os.path.join(work, "cells")
    q = dash_stream.start_stream_dashboard(_stream(spark, root, "inference_logs"), cells, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return dash_stream.sections(dash_stream.latest_cells(spark, cells))


def stream_conversations(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-conversations")
    out = os.path.join(work, "out")
    q = conv_stream.start_stream_conversations(_stream(spark, root, "conversation_events"), out, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return conv_stream.stored_contexts(spark, out)


def stream_call_hours(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream-hours")
    out = os.path.join(work, "out")
    hours.start_stream_hours(_stream(spark, root, "inference_logs"), out, os.path.join(work, "checkpoint")).awaitTermination()
    return hours.published_hours(spark, out)
