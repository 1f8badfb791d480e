"""Listings over the stored conversations table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.operators.windows import global_rank


def get_conversation(threads: DataFrame, conversation_id: str) -> DataFrame:
    """Rows whose id equals ``conversation_id`` exactly (pushed to the scan)."""
    return threads.filter(F.col("id") == F.lit(conversation_id))


def list_conversations(threads: DataFrame) -> DataFrame:
    """All conversations, cancelled included, with ``rank`` 1 for the latest
    ``updated_at`` (ties by id), numbered without a single-task sort."""
    newest_first = -F.coalesce(F.unix_micros("updated_at"), F.lit(-(2 ** 62)))
    return global_rank(threads, newest_first, ["id"])


# Reference SQL (DuckDB) over a view named chat_threads.
LIST_CONVERSATIONS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id ASC) AS BIGINT) AS rank
FROM chat_threads
"""
