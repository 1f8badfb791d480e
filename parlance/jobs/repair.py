"""What has to change in the stored tables (``plans.repair`` stores it)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import repair as ops
from parlance.sources import read_table


def recover_lost_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return ops.recover_lost_telemetry(read_table(spark, root, "model_calls"), read_table(spark, root, "inference_logs"))


def backfill_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.backfill_token_counts(read_table(spark, root, "inference_logs"))


def restore_missing_conversations(spark: SparkSession, root: str) -> DataFrame:
    return ops.restore_missing_conversations(read_table(spark, root, "chat_messages"), read_table(spark, root, "chat_threads"))


def redact_chat_store(spark: SparkSession, root: str) -> DataFrame:
    return ops.redact_chat_store({name: read_table(spark, root, name) for name in ops.FREE_TEXT})


def store_call_turns(spark: SparkSession, root: str) -> DataFrame:
    return ops.store_call_turns(read_table(spark, root, "model_calls"), read_table(spark, root, "chat_messages"))


def repair_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return ops.repair_ingest_audit(read_table(spark, root, "inference_logs"), read_table(spark, root, "ingest_events"))


def recover_archived_replies(spark: SparkSession, root: str) -> DataFrame:
    found = ops.recover_archived_replies(*(read_table(spark, root, name) for name in ("model_calls", "provider_responses", "chat_messages")))
    return found.select("request_id", "conversation_id", "content", "created_at", "provider", "model", "token_count", "latency_ms")
