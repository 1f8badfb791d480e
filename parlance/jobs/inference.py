"""Model calls over stored turns and the turns they store."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions import jsonval as J
from parlance.functions.mock_model import mock_client
from parlance.operators import inference as ops
from parlance.operators.providers import NOT_FOUND, inference_contexts
from parlance.plans.turns import answer_events
from parlance.session import scratch_path
from parlance.sources import read_table
from parlance.sources.tables import SCHEMAS


def batch_infer(spark: SparkSession, root: str, clients: Mapping[str, Callable[[], ops.ModelFn]]) -> DataFrame:
    """Call ``clients[route]`` for every user turn of an existing conversation."""
    ctx = inference_contexts(read_table(spark, root, "chat_messages"), read_table(spark, root, "chat_threads"))
    return ops.batch_infer(ctx.filter(F.col("route") != F.lit(NOT_FOUND)), clients)


def append_assistant_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.append_assistant_messages(read_table(spark, root, "model_calls"), read_table(spark, root, "chat_messages"))


def answer_waiting_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The offline model's reply to every accepted message that has none.

    Replies, telemetry and updated conversations are written under ``out`` (see
    ``plans.turns.answer_events``); the same ``out`` again answers nothing twice.
    """
    stored = [spark.createDataFrame([], SCHEMAS[name]) for name in ("chat_threads", "chat_messages")]
    clients = dict.fromkeys(("openai", "anthropic", "mock"), mock_client)
    done = answer_events(*stored, read_table(spark, root, "conversation_events"), out or scratch_path(spark, "answers"), clients)
    usage = J.usage_counts(F.col("_usage"))
    return done["calls"].withColumn("_usage", J.json_object(F.col("usage"))).select(
        "seq", "conversation_id", F.col("output_text").alias("text"), *usage)
