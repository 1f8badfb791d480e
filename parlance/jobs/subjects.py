"""Whose data is stored, and what goes with a conversation (``plans.subjects`` writes it)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import subjects as ops
from parlance.sources import read_table


def conversations_by_person(spark: SparkSession, root: str) -> DataFrame:
    return ops.conversations_by_person(read_table(spark, root, "chat_messages"))


def export_conversations(spark: SparkSession, root: str) -> DataFrame:
    return ops.export_conversations(read_table(spark, root, "chat_threads"), read_table(spark, root, "chat_messages"))


def erase_cancelled_conversations(spark: SparkSession, root: str) -> DataFrame:
    return ops.rows_to_erase({name: read_table(spark, root, name) for name in ops.HOLDS_CONVERSATIONS})
