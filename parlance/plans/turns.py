"""The whole message path for a log of conversation events.

Message events are gated against the stored conversations; accepted messages
and logged replies become stored turns. Every user turn that no reply follows
is answered: its context (system prompt and the last ``n`` turns including it)
goes to the conversation's model client, the call is logged as telemetry, a
successful reply is stored right after its message, and the conversation's
summary and times are updated. Messages that already have their reply are
never sent to a model.

The number of Spark jobs does not depend on the data (see
``operators.answering`` for how turns that depend on each other are run).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.routing import route
from parlance.operators import answering
from parlance.operators import conversations as conv_ops
from parlance.operators import inference as inf_ops
from parlance.operators import telemetry as tel_ops
from parlance.operators.transcripts import CONTEXT_MESSAGES, SYSTEM_PROMPT
from parlance.operators.windows import DEFAULT_MAX_ROWS
from parlance.sources import read_table
from parlance.sources.tables import path_exists


def process_turns(spark: SparkSession, root: str, out: str,
                  clients: Mapping[str, Callable[[], inf_ops.ModelFn]],
                  n: int = CONTEXT_MESSAGES, system_prompt: str = SYSTEM_PROMPT,
                  max_rows: int = DEFAULT_MAX_ROWS) -> dict[str, DataFrame]:
    """Process the conversation events under ``root`` against its stored
    conversations; see ``answer_events``."""
    return answer_events(*(read_table(spark, root, name) for name in ("chat_threads", "chat_messages", "conversation_events")),
                         out, clients, n, system_prompt, max_rows)


def answer_events(threads: DataFrame, messages: DataFrame, events: DataFrame, out: str,
                  clients: Mapping[str, Callable[[], inf_ops.ModelFn]],
                  n: int = CONTEXT_MESSAGES, system_prompt: str = SYSTEM_PROMPT,
                  max_rows: int = DEFAULT_MAX_ROWS) -> dict[str, DataFrame]:
    """Writes under ``out`` and returns the new tables: ``outcomes`` (gate
    result per message), ``calls`` (model results with their message's
    ``seq``), ``telemetry`` (payload lines), ``messages`` (new user and
    assistant turns) and ``threads`` (the updated conversations).

    ``out`` belongs to the job. Every step commits its own folder; run again
    with the same ``out``, the job keeps the committed steps, so it answers no
    message twice, and redoes only the step that did not finish."""
    spark = events.sparkSession
    base, folded, hot, turns = conv_ops._events_on_store(threads, events, max_rows)
    outcomes = _written(folded.filter(F.col("kind") == "message").select("seq", "conversation_id", "outcome"), out, "outcomes")
    prior = conv_ops.prior_turns(threads, messages, folded, n)
    history = turns.select("seq", "conversation_id", "role", "content", F.lit(True).alias("new")).unionByName(
        prior.withColumn("new", F.lit(False)))
    routing = base.select(F.col("id").alias("conversation_id"), "provider", "model", route(F.col("provider")).alias("route"))
    waiting = answering.waiting_turns(history, n, max_rows, hot=hot is not None).join(routing, on="conversation_id")
    calls = _written(answering.answer(waiting, clients, n, system_prompt), out, "calls")
    telemetry = tel_ops.call_telemetry_lines(calls)
    if not path_exists(spark, os.path.join(out, "telemetry", "_SUCCESS")):
        # An uncommitted folder can only be this job's own unfinished write.
        telemetry.select("line").write.mode("overwrite").text(os.path.join(out, "telemetry"))
    return {
        "outcomes": outcomes,
        "calls": calls,
        "telemetry": telemetry,
        "messages": _new_messages(turns, calls, messages),
        "threads": _updated_threads(base, folded, prior, turns, calls, n, max_rows, hot),
    }


def _written(df: DataFrame, out: str, name: str) -> DataFrame:
    """``df`` read back from its folder under ``out``, written there unless an
    earlier run already did."""
    spark, path = df.sparkSession, os.path.join(out, name)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        # An uncommitted folder can only be this job's own unfinished write.
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _new_messages(turns: DataFrame, calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Turns of the events and new replies, in conversation order: each event
    has two ids above the stored ones, the second for the reply to it."""
    base = messages.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    first = turns.agg(F.min("seq").alias("_first"))
    above = F.broadcast(base.crossJoin(first))
    own_id = F.col("_base") + 1 + 2 * (F.col("seq") - F.col("_first"))
    logged = turns.crossJoin(above).select(
        own_id.alias("id"),
        "conversation_id", "role", "content", "created_at", "provider", "model",
        F.lit(None).cast("long").alias("token_count"), F.lit(None).cast("long").alias("latency_ms"),
        F.lit("{}").alias("metadata_json"),
    )
    replies = inf_ops.reply_turns(calls, "seq").crossJoin(above).withColumn("id", own_id + 1).select(*logged.columns)
    return logged.unionByName(replies)


def _updated_threads(base: DataFrame, folded: DataFrame, prior: DataFrame, turns: DataFrame, calls: DataFrame,
                     n: int, max_rows: int, hot: DataFrame | None) -> DataFrame:
    """Threads with the events applied, the summary after the last reply, old
    or new, and the time of the last new one."""
    replies = inf_ops.reply_turns(calls, "seq")
    place = 2 * F.col("seq")
    together = turns.select(place.alias("seq"), "conversation_id", "role", "content").unionByName(
        replies.select((place + 1).alias("seq"), "conversation_id", "role", "content"))
    updated = conv_ops._fold_into(base, folded, together, n, max_rows, prior_turns=prior.withColumn("seq", place),
                                  hot=None if hot is None else True)
    last = calls.filter(F.col("status") == "success").groupBy(F.col("conversation_id").alias("id")).agg(
        F.max("finished_at").alias("_replied_at"))
    return updated.join(last, on="id", how="left").withColumn(
        "updated_at", F.greatest("updated_at", "_replied_at")).drop("_replied_at")
