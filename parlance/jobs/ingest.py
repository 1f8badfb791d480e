"""Telemetry ingest over raw lines and the stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import ingest as ops
from parlance.session import materialize
from parlance.sources import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_payloads(read_table(spark, root, "telemetry_payloads"))


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ops.validate_payloads(read_table(spark, root, "telemetry_payloads"))


def dedup_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedup_requests(_parsed(spark, root))


def new_logs(spark: SparkSession, root: str) -> DataFrame:
    return ops.new_logs(_parsed(spark, root), read_table(spark, root, "inference_logs"))


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    return ops.ingest_receipts(_parsed(spark, root))


def _batch(spark: SparkSession, root: str):
    return ops.ingest_batch(
        read_table(spark, root, "telemetry_payloads"),
        read_table(spark, root, "inference_logs"),
        read_table(spark, root, "ingest_events"),
    )


def ingest_telemetry_batch(spark: SparkSession, root: str) -> DataFrame:
    """The log rows one ingest run would append (see ``plans.ingest`` to write them)."""
    return _batch(spark, root)[0]


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return _batch(spark, root)[1].select("id", "request_id", "status", "error_message", "created_at")


def payload_resend_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ops.payload_resend_conflicts(_parsed(spark, root))


def audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return ops.audit_reconciliation(read_table(spark, root, "inference_logs"), read_table(spark, root, "ingest_events"))


def reingest_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """The calls that rejected lines still tell of (see ``plans.ingest`` to store them)."""
    return ops.reingest_dead_letters(materialize(_parsed(spark, root)), read_table(spark, root, "inference_logs"))
