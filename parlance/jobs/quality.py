"""Integrity and delivery reports across the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import quality as ops
from parlance.sources import read_table


def check_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_stored_tables({name: read_table(spark, root, name) for name in ops.DECLARED_CONSTRAINTS})


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    tables = {
        name: read_table(spark, root, name).select("conversation_id")
        for name in ("chat_messages", "inference_logs", "model_calls")
    }
    return ops.orphan_records(tables, read_table(spark, root, "chat_threads"))


def telemetry_loss_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.telemetry_loss_report(read_table(spark, root, "model_calls"), read_table(spark, root, "inference_logs"))


def ingest_backlog_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.ingest_backlog_by_hour(read_table(spark, root, "telemetry_payloads"), read_table(spark, root, "inference_logs"))
