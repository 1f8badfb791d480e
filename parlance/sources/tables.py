"""Typed scans of the application's tables.

Every table is read with its declared schema, so a scan never infers types
and Parquet column pruning and filter pushdown apply. A table that has not
been written yet reads as an empty DataFrame with the same schema, the way a
freshly created database has empty tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parlance.session import prepare

# Declared columns of each table, in storage order.
SCHEMAS: dict[str, str] = {
    "chat_threads": (
        "id STRING, title STRING, provider STRING, model STRING, status STRING, summary STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP, last_message_at TIMESTAMP"
    ),
    "chat_messages": (
        "id BIGINT, conversation_id STRING, role STRING, content STRING, created_at TIMESTAMP, "
        "provider STRING, model STRING, token_count BIGINT, latency_ms BIGINT, metadata_json STRING"
    ),
    "inference_logs": (
        "id BIGINT, request_id STRING, conversation_id STRING, session_id STRING, provider STRING, "
        "model STRING, status STRING, latency_ms BIGINT, prompt_tokens BIGINT, "
        "completion_tokens BIGINT, total_tokens BIGINT, input_preview STRING, output_preview STRING, "
        "error_message STRING, error_type STRING, started_at STRING, finished_at STRING, "
        "raw_payload STRING, created_at TIMESTAMP"
    ),
    "ingest_events": (
        "id BIGINT, request_id STRING, status STRING, error_message STRING, created_at TIMESTAMP"
    ),
    "telemetry_payloads": "arrival_seq BIGINT, arrived_at TIMESTAMP, body STRING",
    "conversation_events": (
        "seq BIGINT, conversation_id STRING, kind STRING, ts TIMESTAMP, title STRING, "
        "provider STRING, model STRING, content STRING"
    ),
    "model_calls": (
        "request_id STRING, conversation_id STRING, provider STRING, model STRING, status STRING, "
        "started_at TIMESTAMP, finished_at TIMESTAMP, latency_ms BIGINT, input_text STRING, "
        "output_text STRING, usage STRING, error_message STRING, error_type STRING"
    ),
    "provider_responses": (
        "request_id STRING, provider STRING, model STRING, received_at TIMESTAMP, body STRING"
    ),
    # Lines that no ingest can store, from the payload table and from files.
    "telemetry_quarantine": "arrival_seq BIGINT, arrived_at TIMESTAMP, body STRING, reject_reason STRING",
    "telemetry_file_quarantine": "file STRING, line_number BIGINT, arrived_at TIMESTAMP, body STRING, reject_reason STRING",
    # Shared tables used as stand-in inputs.
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root`` (one Parquet dataset per table)."""
    return os.path.join(root, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
    except Exception:
        # Without a local SparkContext (Spark Connect), probe by reading.
        try:
            spark.read.parquet(path).schema
            return True
        except Exception:
            return False
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def run_path(root: str, name: str) -> str:
    """Where runs (see ``plans.store.Run``) write their rows of table ``name``."""
    return os.path.join(root, "runs", name)


def finished_runs(spark: SparkSession, root: str) -> list[str]:
    """Names of the runs under ``root`` that wrote all their tables."""
    path = run_path(root, "finished")
    return [r["run"] for r in spark.read.schema("run STRING").parquet(path).collect()] if path_exists(spark, path) else []


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema.

    Besides the table's own files these are the rows of finished runs, without
    the rows that finished runs removed. A missing table is empty rather than
    an error.
    """
    prepare(spark)
    schema = SCHEMAS[name]
    # Partitioned tables add their partition columns; keep the declared ones.
    parts = [spark.read.schema(schema).parquet(path).select(*column_names(name))
             for path in [table_path(root, name)] if path_exists(spark, path)]
    runs = finished_runs(spark, root)

    def from_runs(table: str) -> list[DataFrame]:
        if not runs or not path_exists(spark, run_path(root, table)):
            return []
        rows = spark.read.schema(schema + ", run STRING").parquet(run_path(root, table))
        return [rows.where(rows["run"].isin(runs)).select(*column_names(name))]

    parts += from_runs(name)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    for removed in from_runs(removed_name(name)):
        rows = rows.join(removed.select("id"), on="id", how="left_anti").select(*column_names(name))
    return rows


def removed_name(name: str) -> str:
    """The quarantine that rows taken out of table ``name`` are moved to."""
    return f"{name}_removed"


def column_names(name: str) -> list[str]:
    """Declared column names of table ``name``, in order."""
    return [part.strip().split(" ")[0] for part in SCHEMAS[name].split(",")]


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a streaming source with its declared schema.

    A table stored as a folder streams that folder, new files becoming new
    micro-batches; a table stored as one file streams it from its parent
    folder through a file-name filter.
    """
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_exists(spark, run_path(root, name)):
        raise ValueError(f"{name} under {root} holds rows of runs, which show all at once and cannot be streamed")
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path).select(*column_names(name))
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)
