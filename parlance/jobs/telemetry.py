"""Telemetry payloads and redaction over model calls, logs and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import telemetry as ops
from parlance.sources import read_table


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_calls")


def build_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return ops.build_telemetry(_calls(spark, root))


def error_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return ops.error_telemetry(_calls(spark, root))


def emit_call_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return ops.call_telemetry_lines(_calls(spark, root))


def extract_usage(spark: SparkSession, root: str) -> DataFrame:
    return ops.extract_usage(_calls(spark, root))


def redact_pii(spark: SparkSession, root: str) -> DataFrame:
    return ops.redact_pii(_calls(spark, root))


def redacted_previews(spark: SparkSession, root: str) -> DataFrame:
    return ops.redacted_previews(_calls(spark, root))


def redact_documents(spark: SparkSession, root: str) -> DataFrame:
    return ops.redact_documents(read_table(spark, root, "documents"))


def pii_exposure_audit(spark: SparkSession, root: str) -> DataFrame:
    return ops.pii_exposure_audit(read_table(spark, root, "inference_logs"))


def provider_error_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.provider_error_messages(_calls(spark, root))
