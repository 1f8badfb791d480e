"""Repairs of the stored tables: lost telemetry and token counts, missing
conversations and turns, and personal data that was stored unredacted.

Each function returns only what has to change, and nothing once the change
is stored, so a repair can run again at any time (``plans.repair`` stores it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions import jsonval as J
from parlance.functions.redaction import redact
from parlance.operators.inference import reply_turns
from parlance.operators.ingest import LOG_COLUMNS
from parlance.operators.parallel import spread
from parlance.operators.providers import archived_results
from parlance.operators.service import reply_request_ids
from parlance.operators.telemetry import build_telemetry, error_telemetry
from parlance.operators.transcripts import CONTEXT_MESSAGES, latest_summaries
from parlance.operators.windows import global_rank

# Table -> columns of free text that may hold personal data or secrets.
FREE_TEXT = {
    "chat_threads": ["title", "summary"],
    "chat_messages": ["content"],
    "inference_logs": ["input_preview", "output_preview", "error_message"],
}


def _above(table: DataFrame) -> DataFrame:
    """The largest stored id (0 for an empty table) as a one-row table."""
    return F.broadcast(table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base")))


def recover_lost_telemetry(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """The stored log of every call that has none, as its telemetry would
    have left it, with ids above the stored ones in order of finish time."""
    lost = calls.join(logs.select("request_id"), on="request_id", how="left_anti")
    ranked = global_rank(lost.select("request_id", F.col("finished_at").alias("_finished")), F.col("_finished"), ["request_id"])
    payloads = build_telemetry(lost).unionByName(error_telemetry(lost))
    return payloads.join(ranked.select("request_id", "rank"), on="request_id").crossJoin(_above(logs)).select(
        (F.col("_base") + F.col("rank")).alias("id"), *LOG_COLUMNS[1:-1],
        F.date_trunc("second", F.current_timestamp()).alias("created_at"))


def filled_token_counts(raw_payload: Column) -> dict[str, Column]:
    """New value of each token column of a log: the stored one, else the one
    in the payload's usage under either name in use, else, for the total, the
    sum of the other two. ``raw_payload`` is the parsed payload."""
    usage = J.field(raw_payload, "usage")

    def first(stored: str, *names: str) -> Column:
        return F.coalesce(F.col(stored), *[F.when(J.is_object(usage), J.whole_number(J.field(usage, n))) for n in names])

    prompt = first("prompt_tokens", "prompt_tokens", "input_tokens")
    completion = first("completion_tokens", "completion_tokens", "output_tokens")
    total = F.coalesce(first("total_tokens", "total_tokens"), F.try_add(prompt, completion))
    return {"prompt_tokens": prompt, "completion_tokens": completion, "total_tokens": total}


def backfill_token_counts(logs: DataFrame) -> DataFrame:
    """Logs whose missing token counts their raw payload can supply, with all
    three counts as they should be. Only logs that miss one are parsed."""
    names = ["prompt_tokens", "completion_tokens", "total_tokens"]
    gaps = logs.filter(" OR ".join(f"{n} IS NULL" for n in names))
    parsed = spread(gaps.select("id", "request_id", *names, "raw_payload")).withColumn("_raw", J.json_object(F.col("raw_payload")))
    new = filled_token_counts(F.col("_raw"))
    both = parsed.select("id", "request_id", *names, *[new[n].alias(f"_new_{n}") for n in names])
    changed = F.lit(False)
    for n in names:
        changed = changed | (F.col(n).isNull() & F.col(f"_new_{n}").isNotNull())
    return J.keep_where(both.withColumn("_changed", changed), "_changed").select(
        "id", "request_id", *[F.col(f"_new_{n}").alias(n) for n in names])


def restore_missing_conversations(messages: DataFrame, threads: DataFrame, n: int = CONTEXT_MESSAGES) -> DataFrame:
    """A conversation row for every id that messages refer to and ``threads``
    lacks. Provider, model and summary come from its latest reply; without
    one they are those of a new conversation. Messages without a conversation
    id belong to none."""
    known = threads.select(F.col("id").alias("conversation_id"))
    orphans = messages.filter(F.col("conversation_id").isNotNull()).join(known, on="conversation_id", how="left_anti")
    reply = F.col("role") == "assistant"
    rebuilt = orphans.groupBy(F.col("conversation_id").alias("id")).agg(
        F.max(F.when(reply, F.struct("id", "provider", "model"))).alias("_reply"),
        F.min("created_at").alias("created_at"), F.max("created_at").alias("updated_at"),
        F.max(F.when(F.col("role") == "user", F.col("created_at"))).alias("last_message_at"))
    return rebuilt.join(latest_summaries(orphans, n), on="id", how="left").select(
        "id", F.lit("New conversation").alias("title"),
        F.coalesce("_reply.provider", F.lit("mock")).alias("provider"), F.coalesce("_reply.model", F.lit("mock-chat")).alias("model"),
        F.lit("active").alias("status"), F.coalesce("summary", F.lit("")).alias("summary"),
        "created_at", "updated_at", "last_message_at")


def redacted_values(name: str, table: DataFrame) -> DataFrame:
    """Every free-text value of table ``name`` that redaction changes."""
    values = ", ".join(f"'{c}', {c}" for c in FREE_TEXT[name])
    stacked = spread(table).selectExpr("CAST(id AS STRING) AS row_id", f"stack({len(FREE_TEXT[name])}, {values}) AS (column_name, _old)")
    redacted = stacked.filter(F.col("_old").isNotNull()).withColumn("new_value", redact(F.col("_old")))
    changed = J.keep_where(redacted.withColumn("_changed", F.col("new_value") != F.col("_old")), "_changed")
    return changed.select(F.lit(name).alias("table_name"), "row_id", "column_name", "new_value")


def redact_chat_store(tables: dict[str, DataFrame]) -> DataFrame:
    """``redacted_values`` of all tables that hold free text."""
    first, *rest = [redacted_values(name, tables[name]) for name in FREE_TEXT]
    for part in rest:
        first = first.unionByName(part)
    return first


def store_call_turns(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """The user turn of every call no stored turn names yet, and the
    assistant turn of each that succeeded.

    Calls are numbered by start time, then request id, and each takes two
    adjacent ids above the stored ones, so a reply follows its own question
    even where calls of a conversation overlap.
    """
    known = reply_request_ids(messages).select("request_id").filter(F.col("request_id").isNotNull())
    fresh = global_rank(calls.join(known, on="request_id", how="left_anti"), F.col("started_at"), ["request_id"])
    replies = reply_turns(fresh, "request_id", "rank").withColumn("_place", 2 * F.col("rank"))
    users = fresh.select(
        "request_id", "rank", "conversation_id", F.lit("user").alias("role"), F.col("input_text").alias("content"),
        F.date_trunc("second", "started_at").alias("created_at"),
        F.lit(None).cast("string").alias("provider"), F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("long").alias("token_count"), F.lit(None).cast("long").alias("latency_ms"),
        F.to_json(F.struct("request_id")).alias("metadata_json"), (2 * F.col("rank") - 1).alias("_place"))
    return users.unionByName(replies).crossJoin(_above(messages)).select(
        "request_id", "role", (F.col("_base") + F.col("_place")).alias("id"), "conversation_id", "content", "created_at",
        "provider", "model", "token_count", "latency_ms", "metadata_json")


def recover_archived_replies(calls: DataFrame, responses: DataFrame, messages: DataFrame) -> DataFrame:
    """The assistant turn of every call that is recorded as failed although the
    archive holds its reply, unless a stored turn already has it. Ids are above
    the stored ones, in order of arrival."""
    known = reply_request_ids(messages.filter(F.col("role") == "assistant")).select("request_id").filter(F.col("request_id").isNotNull())
    failed = calls.filter(~F.col("status").eqNullSafe(F.lit("success"))).select("request_id", "conversation_id", "provider", "model", "latency_ms")
    found = failed.join(archived_results(responses).filter("ok"), on="request_id").join(known, on="request_id", how="left_anti")
    ranked = global_rank(found, F.col("received_at"), ["request_id"]).withColumn("_usage", J.json_object(F.col("usage")))
    return ranked.crossJoin(_above(messages)).select(
        "request_id", (F.col("_base") + F.col("rank")).alias("id"), "conversation_id", F.lit("assistant").alias("role"),
        F.col("text").alias("content"), F.date_trunc("second", "received_at").alias("created_at"), "provider", "model",
        J.usage_counts(F.col("_usage"))[2].alias("token_count"), "latency_ms",
        F.to_json(F.struct("request_id", F.col("_usage").alias("usage"))).alias("metadata_json"))


def repair_ingest_audit(logs: DataFrame, audit: DataFrame) -> DataFrame:
    """What it takes to have exactly one audit row for each stored request id.

    ``action`` 'add': an id without an audit row (``audit_id`` null,
    ``created_at`` of its first log). 'remove': an audit row whose id is null
    or not stored, or that repeats the id of an earlier row.

    Ids are reduced to one row on both sides before they meet, so one that
    stands in a large share of the rows does not gather in a task.
    """
    stored = logs.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.min(F.struct("id", "created_at")).alias("_log"))
    audited = audit.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.min("id").alias("_keep"))
    both = stored.join(audited, on="request_id", how="full_outer")
    added = both.filter(F.col("_keep").isNull()).select(
        "request_id", F.lit(None).cast("long").alias("audit_id"), F.lit("add").alias("action"), F.col("_log.created_at").alias("created_at"))
    kept = both.filter(F.col("_log").isNotNull() & F.col("_keep").isNotNull()).select(F.col("_keep").alias("id"))
    removed = audit.join(kept, on="id", how="left_anti").select(
        "request_id", F.col("id").alias("audit_id"), F.lit("remove").alias("action"), "created_at")
    return added.unionByName(removed)


# Reference SQL (DuckDB) over views named inference_logs and ingest_events.
REPAIR_INGEST_AUDIT_SQL = """
SELECT request_id, CAST(NULL AS BIGINT) AS audit_id, 'add' AS action, arg_min(created_at, id) AS created_at
FROM inference_logs
WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM ingest_events WHERE request_id IS NOT NULL)
GROUP BY request_id
UNION ALL
SELECT request_id, id, 'remove', created_at
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY id) AS place FROM ingest_events)
WHERE place > 1 OR request_id IS NULL
   OR request_id NOT IN (SELECT request_id FROM inference_logs WHERE request_id IS NOT NULL)
"""
