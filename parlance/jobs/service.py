"""Request traces, spend, outages and load over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import service as ops
from parlance.sources import read_table


def trace_requests(spark: SparkSession, root: str) -> DataFrame:
    places = ["model_calls", "provider_responses", "telemetry_payloads", "inference_logs", "ingest_events", "chat_messages"]
    return ops.trace_requests(*[read_table(spark, root, name) for name in places])


def conversation_cost_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.conversation_cost_by_day(read_table(spark, root, "chat_messages"), read_table(spark, root, "chat_threads"))


def provider_failure_runs(spark: SparkSession, root: str) -> DataFrame:
    return ops.provider_failure_runs(read_table(spark, root, "inference_logs"))


def peak_concurrent_calls(spark: SparkSession, root: str) -> DataFrame:
    return ops.peak_concurrent_calls(read_table(spark, root, "model_calls"))
