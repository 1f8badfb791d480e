"""Dashboard and log analytics over the stored call logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import dashboard as ops
from parlance.operators import forecast
from parlance.sources import read_table


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inference_logs")


def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.dashboard_totals(_logs(spark, root))


def provider_mix(spark: SparkSession, root: str) -> DataFrame:
    return ops.provider_mix(_logs(spark, root))


def hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    return ops.hourly_throughput(_logs(spark, root))


def summary_cards(spark: SparkSession, root: str) -> DataFrame:
    return ops.summary_cards(_logs(spark, root))


def recent_logs(spark: SparkSession, root: str) -> DataFrame:
    return ops.recent_logs(_logs(spark, root))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.dashboard_summary(_logs(spark, root))


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return ops.error_breakdown(_logs(spark, root))


def error_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.error_rate_by_hour(_logs(spark, root))


def latency_percentiles_by_provider(spark: SparkSession, root: str) -> DataFrame:
    return ops.latency_percentiles_by_provider(_logs(spark, root))


def distinct_conversations_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_conversations_by_hour(_logs(spark, root))


def token_usage_by_model_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.token_usage_by_model_day(_logs(spark, root))


def top_conversations_by_tokens(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_conversations_by_tokens(_logs(spark, root))


def slowest_calls(spark: SparkSession, root: str) -> DataFrame:
    return ops.slowest_calls(_logs(spark, root))


def ingest_lag_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.ingest_lag_by_hour(_logs(spark, root))


def latency_percentiles_by_model_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.latency_percentiles_by_model_day(_logs(spark, root))


def session_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.session_mismatch_report(_logs(spark, root))


def forecast_hourly_calls(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_hourly_calls(_logs(spark, root))
