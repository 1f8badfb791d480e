"""Conversation state from the event log and the stored conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import conversations as ops
from parlance.sources import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "conversation_events")


def gate_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.gate_messages(_events(spark, root))


def conversation_status(spark: SparkSession, root: str) -> DataFrame:
    return ops.conversation_status(_events(spark, root))


def create_conversations(spark: SparkSession, root: str) -> DataFrame:
    return ops.create_conversations(_events(spark, root))


def messages_from_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.messages_from_events(_events(spark, root))


def conversation_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.conversation_snapshot(_events(spark, root))


def apply_conversation_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.apply_conversation_events(
        read_table(spark, root, "chat_threads"), read_table(spark, root, "chat_messages"), _events(spark, root)
    )


def get_conversation(spark: SparkSession, root: str, conversation_id: str | None = None) -> DataFrame:
    """One stored conversation by id; by default the most recently updated."""
    threads = read_table(spark, root, "chat_threads")
    if conversation_id is None:
        row = threads.orderBy(F.col("updated_at").desc(), "id").select("id").first()
        conversation_id = row["id"] if row else ""
    return threads.filter(F.col("id") == F.lit(conversation_id))


def list_conversations(spark: SparkSession, root: str) -> DataFrame:
    from parlance.operators.threads import list_conversations as listing

    return listing(read_table(spark, root, "chat_threads"))


def conversation_turn_latency(spark: SparkSession, root: str) -> DataFrame:
    return ops.conversation_turn_latency(_events(spark, root))


def append_user_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.append_user_messages(
        read_table(spark, root, "chat_threads"), read_table(spark, root, "chat_messages"), _events(spark, root)
    )
