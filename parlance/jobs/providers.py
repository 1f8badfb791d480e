"""Provider routing, request bodies and archived responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import providers as ops
from parlance.sources import read_table


def route_provider(spark: SparkSession, root: str) -> DataFrame:
    return ops.route_provider(read_table(spark, root, "chat_threads"))


def provider_spelling_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.provider_spelling_report({
        name: read_table(spark, root, name).select("provider")
        for name in ("chat_threads", "inference_logs", "model_calls")
    })


def prepare_provider_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.prepare_provider_requests(read_table(spark, root, "chat_messages"), read_table(spark, root, "chat_threads"))


def openai_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.requests_for(prepare_provider_requests(spark, root), "openai")


def anthropic_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.requests_for(prepare_provider_requests(spark, root), "anthropic")


def parse_openai_responses(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_openai_responses(read_table(spark, root, "provider_responses"))


def parse_anthropic_responses(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_anthropic_responses(read_table(spark, root, "provider_responses"))


def normalise_archived_responses(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalise_archived_responses(read_table(spark, root, "provider_responses"))
