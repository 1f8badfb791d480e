"""Jobs that store the repairs of ``operators.repair``.

Appends go to the tables under ``store``; jobs that change stored rows write
new versions of the tables under ``out``. Running a job again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions import jsonval as J
from parlance.functions.redaction import redact
from parlance.operators import repair as ops
from parlance.operators.ingest import ACCEPTED
from parlance.operators.windows import global_rank
from parlance.plans.store import Run, append, write_new
from parlance.session import materialize
from parlance.sources import read_table


def recover_logs(spark: SparkSession, calls: DataFrame, store: str) -> None:
    """Add the log of every call that has none, and the accepted audit row of
    each; both show at once."""
    audit = read_table(spark, store, "ingest_events")
    recovered = materialize(ops.recover_lost_telemetry(calls, read_table(spark, store, "inference_logs")))
    first = recovered.agg(F.min("id").alias("_first"))
    base = audit.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    unaudited = recovered.join(audit.select("request_id"), on="request_id", how="left_anti")
    rows = unaudited.crossJoin(F.broadcast(first)).crossJoin(F.broadcast(base)).select(
        (F.col("_base") + 1 + F.col("id") - F.col("_first")).alias("id"), "request_id", F.lit(ACCEPTED).alias("status"),
        F.lit(None).cast("string").alias("error_message"), "created_at")
    run = Run(spark, store)
    run.add(rows, "ingest_events")
    run.add(recovered, "inference_logs")
    run.finish()


def repair_audit(spark: SparkSession, store: str) -> None:
    """Bring ``ingest_events`` in step with the stored logs: missing rows are
    added with new ids, and rows that match no log or repeat another go to the
    table's quarantine. Both show at once; kept rows do not change."""
    audit = read_table(spark, store, "ingest_events")
    changes = materialize(ops.repair_ingest_audit(read_table(spark, store, "inference_logs"), audit))
    missing = global_rank(changes.filter(F.col("action") == "add"), F.unix_micros("created_at"), ["request_id"])
    base = audit.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    run = Run(spark, store)
    run.add(missing.crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("rank")).alias("id"), "request_id", F.lit(ACCEPTED).alias("status"),
        F.lit(None).cast("string").alias("error_message"), "created_at"), "ingest_events")
    run.remove(audit.join(changes.select(F.col("audit_id").alias("id")), on="id", how="left_semi"), "ingest_events")
    run.finish()


def restore_conversations(spark: SparkSession, store: str) -> None:
    """Append the conversations that stored messages refer to and that are missing."""
    missing = ops.restore_missing_conversations(read_table(spark, store, "chat_messages"), read_table(spark, store, "chat_threads"))
    append(missing, store, "chat_threads")


def append_call_turns(spark: SparkSession, calls: DataFrame, store: str) -> None:
    """Append the turns of calls not stored yet. Both turns of a call are in
    one write, which commits as a whole."""
    append(ops.store_call_turns(calls, read_table(spark, store, "chat_messages")), store, "chat_messages")


def append_archived_replies(spark: SparkSession, root: str, store: str) -> None:
    """Append the replies that only the archive under ``root`` still holds."""
    calls, responses = (read_table(spark, root, name) for name in ("model_calls", "provider_responses"))
    append(ops.recover_archived_replies(calls, responses, read_table(spark, store, "chat_messages")), store, "chat_messages")


def fill_token_counts(spark: SparkSession, root: str, out: str) -> None:
    """``inference_logs`` with missing token counts filled in, under ``out``."""
    parsed = read_table(spark, root, "inference_logs").withColumn("_raw", J.json_object(F.col("raw_payload")))
    write_new(parsed.withColumns(ops.filled_token_counts(F.col("_raw"))), out, "inference_logs")


def redact_store(spark: SparkSession, root: str, out: str) -> None:
    """The tables that hold free text, redacted, under ``out``."""
    for name, columns in ops.FREE_TEXT.items():
        write_new(read_table(spark, root, name).withColumns({c: redact(F.col(c)) for c in columns}), out, name)
