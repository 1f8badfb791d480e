"""Jobs that write derived tables: request tables per route, normalised
responses with a separate error table, telemetry lines, and conversation
tables rebuilt from events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import conversations as conv_ops
from parlance.operators import inference as inf_ops
from parlance.operators import providers as prov_ops
from parlance.operators import telemetry as tel_ops
from parlance.operators import transcripts as tr_ops
from parlance.plans.store import append, write_new
from parlance.sources import read_table

ROUTED = ["openai", "anthropic"]


def write_request_tables(spark: SparkSession, root: str, out: str) -> None:
    """One request table per provider route under ``out/provider_requests``
    (a ``route=<name>`` folder each); mock and not_found turns get none.
    The target must not exist yet."""
    prepared = prov_ops.prepare_provider_requests(read_table(spark, root, "chat_messages"), read_table(spark, root, "chat_threads"))
    prepared = prepared.filter(F.col("route").isin(*ROUTED))
    prepared.write.partitionBy("route").parquet(os.path.join(out, "provider_requests"))


def request_table(spark: SparkSession, out: str, route: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "provider_requests")).filter(F.col("route") == route).drop("route")


def write_normalised_responses(spark: SparkSession, root: str, out: str) -> None:
    """The normalised results of archived responses, and the rows that are
    not ok in a separate error table. The targets must not exist yet."""
    normalised = prov_ops.normalise_archived_responses(read_table(spark, root, "provider_responses"))
    normalised.write.parquet(os.path.join(out, "normalised_responses"))
    stored = spark.read.parquet(os.path.join(out, "normalised_responses"))
    stored.filter(~F.col("ok")).write.parquet(os.path.join(out, "response_errors"))


def emit_call_telemetry(spark: SparkSession, root: str, folder: str) -> None:
    """One telemetry JSON line per model call, appended as text files to
    ``folder``. Calls whose request id already has a line there are skipped,
    so a rerun adds nothing and nothing is ever removed."""
    from parlance.functions import jsonval as J
    from parlance.sources.tables import path_exists

    lines = tel_ops.call_telemetry_lines(read_table(spark, root, "model_calls"))
    if path_exists(spark, folder):
        written = spark.read.text(folder).select(
            F.try_variant_get(J.json_object(F.col("value")), "$.request_id", "string").alias("request_id")
        ).filter(F.col("request_id").isNotNull())
        lines = lines.join(written, on="request_id", how="left_anti")
    lines.select("line").write.mode("append").text(folder)


def _stored_turns(turns: DataFrame, messages: DataFrame) -> DataFrame:
    """Event turns in the stored-message layout, with ids above ``messages``'."""
    base = messages.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    first = turns.agg(F.min("seq").alias("_first"))
    return turns.crossJoin(F.broadcast(base)).crossJoin(F.broadcast(first)).select(
        (F.col("_base") + F.lit(1) + F.col("seq") - F.col("_first")).alias("id"),
        "conversation_id", "role", "content", "created_at", "provider", "model",
        F.lit(None).cast("long").alias("token_count"), F.lit(None).cast("long").alias("latency_ms"),
        F.to_json(F.struct(F.col("seq").alias("event_seq"))).alias("metadata_json"),
    )


def apply_events(spark: SparkSession, root: str, out: str) -> None:
    """New versions of the conversation tables under ``out``: threads upserted
    from the event log (stored rows updated, created ones inserted), and the
    turns the events store appended after the stored messages with ids above
    them."""
    threads = read_table(spark, root, "chat_threads")
    messages = read_table(spark, root, "chat_messages")
    events = read_table(spark, root, "conversation_events")
    write_new(conv_ops.apply_conversation_events(threads, messages, events), out, "chat_threads")
    turns = conv_ops.event_turns(threads, events)
    write_new(messages.unionByName(_stored_turns(turns, messages)), out, "chat_messages")


def append_replies(spark: SparkSession, calls: DataFrame, store: str) -> None:
    """Append one assistant turn per successful call to ``chat_messages``.
    Calls whose request id a stored turn already names are skipped."""
    messages = read_table(spark, store, "chat_messages")
    known = messages.select(F.get_json_object("metadata_json", "$.request_id").alias("request_id")).filter(F.col("request_id").isNotNull())
    fresh = calls.join(known, on="request_id", how="left_anti")
    append(inf_ops.append_assistant_messages(fresh, messages).drop("request_id"), store, "chat_messages")


def refresh_summaries(spark: SparkSession, root: str, out: str) -> None:
    """``chat_threads`` with each summary recomputed from its latest reply,
    written under ``out``; threads without replies keep theirs."""
    threads = read_table(spark, root, "chat_threads")
    fresh = tr_ops.refresh_thread_summaries(threads, read_table(spark, root, "chat_messages"))
    updated = threads.join(fresh.withColumnRenamed("summary", "_new"), on="id", how="left").withColumn(
        "summary", F.coalesce(F.col("_new"), F.col("summary"))
    ).drop("_new")
    write_new(updated.select(*threads.columns), out, "chat_threads")


def append_created_conversations(spark: SparkSession, root: str, store: str) -> None:
    """Append the conversations that create events make and ``store`` does
    not hold yet to its ``chat_threads``; a rerun appends nothing."""
    created = conv_ops.create_conversations(read_table(spark, root, "conversation_events"))
    known = read_table(spark, store, "chat_threads").select("id")
    append(created.join(known, on="id", how="left_anti"), store, "chat_threads")


def append_event_turns(spark: SparkSession, root: str, store: str) -> None:
    """Append the turns the events store (accepted messages and replies of
    stored or created conversations) to ``chat_messages`` under ``store``,
    with ids above the stored ones; rejected messages write nothing. A turn
    keeps its event's seq in its metadata, so a rerun appends nothing."""
    threads = read_table(spark, store, "chat_threads")
    messages = read_table(spark, store, "chat_messages")
    events = read_table(spark, root, "conversation_events")
    known = messages.select(F.get_json_object("metadata_json", "$.event_seq").cast("long").alias("seq")).filter(F.col("seq").isNotNull())
    turns = conv_ops.event_turns(threads, events).join(known, on="seq", how="left_anti")
    append(_stored_turns(turns, messages), store, "chat_messages")
