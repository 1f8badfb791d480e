"""Jobs over stored conversation turns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import transcripts as ops
from parlance.sources import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_messages")


def context_windows(spark: SparkSession, root: str) -> DataFrame:
    return ops.context_windows(_messages(spark, root))


def user_turn_context(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_turn_context(_messages(spark, root))


def flag_recall_turns(spark: SparkSession, root: str) -> DataFrame:
    return ops.flag_recall_turns(_messages(spark, root))


def estimate_tokens(spark: SparkSession, root: str) -> DataFrame:
    return ops.estimate_tokens(_messages(spark, root))


def rolling_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.rolling_summary(_messages(spark, root))


def refresh_thread_summaries(spark: SparkSession, root: str) -> DataFrame:
    return ops.refresh_thread_summaries(read_table(spark, root, "chat_threads"), _messages(spark, root))


def recent_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.recent_messages(_messages(spark, root))


def busiest_conversation(messages: DataFrame) -> str | None:
    """The conversation with the most stored turns (ties by id), or None."""
    row = messages.groupBy("conversation_id").count().orderBy(F.col("count").desc(), "conversation_id").first()
    return row["conversation_id"] if row else None


def conversation_messages(spark: SparkSession, root: str, conversation_id: str | None = None) -> DataFrame:
    """One transcript; by default that of the busiest conversation."""
    messages = _messages(spark, root)
    if conversation_id is None:
        conversation_id = busiest_conversation(messages) or ""
    return ops.conversation_messages(messages, conversation_id)


def conversation_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.conversation_activity_stats(_messages(spark, root))


def unanswered_user_turns(spark: SparkSession, root: str) -> DataFrame:
    return ops.unanswered_user_turns(_messages(spark, root))


def chunk_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.chunk_messages(_messages(spark, root))


def attach_conversation(spark: SparkSession, root: str) -> DataFrame:
    return ops.attach_conversation(_messages(spark, root), read_table(spark, root, "chat_threads"))
