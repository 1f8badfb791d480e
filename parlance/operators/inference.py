"""Batch model calls and the stored turns they produce.

``batch_infer`` calls a caller-supplied function for each prepared context
inside ``mapInPandas``: rows stay in their partitions, each Python worker
builds its clients once per partition, and an exception becomes an error
row instead of failing the task. Request ids are derived from the
conversation and message ids, so a retried task produces the same ids
(the model call itself may repeat on retry).
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions import jsonval as J
from parlance.operators.windows import global_rank

# A model client: (messages as [{role, content}], model name) -> (reply text, usage dict).
ModelFn = Callable[[list, str], tuple]

CALL_SCHEMA = (
    "request_id string, conversation_id string, provider string, model string, status string, "
    "started_at timestamp, finished_at timestamp, latency_ms bigint, input_text string, output_text string, "
    "usage string, error_message string, error_type string"
)


def _plain(value):
    """Arrow-friendly Python value for a passed-through column."""
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def call_model(generate: ModelFn, messages: list, model: str) -> dict:
    """One timed model call; an exception becomes an error result."""
    started = datetime.now(timezone.utc)
    t0 = time.perf_counter()
    try:
        text, usage = generate(messages, model)
        status, error, error_type = "success", None, None
        text = "" if text is None else str(text)
        usage = usage if isinstance(usage, dict) else {}
    except Exception as exc:
        text, usage, status = "", {}, "error"
        error, error_type = str(exc), type(exc).__name__
    latency = int((time.perf_counter() - t0) * 1000)
    finished = datetime.now(timezone.utc)
    return {
        "status": status,
        "started_at": pd.Timestamp(started),
        "finished_at": pd.Timestamp(finished),
        "latency_ms": latency,
        "output_text": text,
        "usage": json.dumps(usage, ensure_ascii=True),
        "error_message": error,
        "error_type": error_type,
    }


def _call_partition(clients: Mapping[str, Callable[[], ModelFn]], keep: list[str] = ()):
    columns = [c.split()[0] for c in CALL_SCHEMA.split(", ")] + list(keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made: dict[str, ModelFn] = {}

        def client(route: str) -> ModelFn:
            # Made inside the guarded call: a failing factory gives error rows too.
            if route not in made:
                made[route] = clients[route]()
            return made[route]

        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                route = row.route
                messages = [{"role": m["role"], "content": m["content"]} for m in row.context]
                user_text = next((m["content"] for m in reversed(messages) if m["role"] == "user"), "")
                out.append({
                    **{k: _plain(getattr(row, k)) for k in keep},
                    "request_id": row.request_id,
                    "conversation_id": row.conversation_id,
                    "provider": row.provider,
                    "model": row.model,
                    "input_text": user_text,
                    **call_model(lambda *call, route=route: client(route)(*call), messages, row.model),
                })
            yield pd.DataFrame(out, columns=columns)

    return run


def request_id(conversation_id, message_id):
    """A stable, UUID-shaped request id for the call answering one message."""
    digest = F.sha2(F.concat_ws("/", conversation_id, message_id.cast("string")), 256)
    parts = [F.substring(digest, a, b) for a, b in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def batch_infer(contexts: DataFrame, clients: Mapping[str, Callable[[], ModelFn]],
                keep: list[str] = ()) -> DataFrame:
    """Model-call results for prepared contexts.

    ``contexts`` holds ``id`` (the user message), ``conversation_id``,
    ``provider`` (as stored), ``model``, ``route`` and ``context``;
    ``clients`` maps each route to a factory making that route's model
    function once per partition. Columns named in ``keep`` pass through
    to the result unchanged.
    """
    import sys

    from parlance.session import ship_by_value

    ship_by_value(sys.modules[__name__])
    keep = list(keep)
    prepared = contexts.select(
        request_id(F.col("conversation_id"), F.col("id")).alias("request_id"),
        "conversation_id", "provider", "model", "route", "context", *keep,
    )
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in prepared.schema.fields if f.name in keep)
    schema = CALL_SCHEMA + (", " + kept if kept else "")
    return prepared.mapInPandas(_call_partition(dict(clients), keep), schema)


def reply_turns(calls: DataFrame, *keep: str) -> DataFrame:
    """The stored assistant turn of every successful call, without an id;
    columns named in ``keep`` pass through."""
    ok = calls.filter(F.coalesce(F.col("status") == F.lit("success"), F.lit(False)))
    parsed = ok.withColumn("_usage_obj", J.json_object(F.col("usage")))
    usage = F.coalesce(F.col("_usage_obj"), F.parse_json(F.lit("{}")))
    return parsed.select(
        *keep,
        "conversation_id",
        F.lit("assistant").alias("role"),
        F.coalesce(F.col("output_text"), F.lit("")).alias("content"),
        F.date_trunc("second", F.col("finished_at")).alias("created_at"),
        "provider",
        "model",
        J.usage_counts(F.col("_usage_obj"))[2].alias("token_count"),
        "latency_ms",
        F.to_json(F.struct(F.col("request_id").alias("request_id"), usage.alias("usage"))).alias("metadata_json"),
    )


def append_assistant_messages(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """One stored assistant turn per successful call, with ids above every
    stored message id, rising with finish time then request id."""
    turns = reply_turns(calls, "request_id", "finished_at")
    ranked = global_rank(turns, F.unix_micros("finished_at"), ["request_id"])
    base = messages.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    return ranked.crossJoin(F.broadcast(base)).select(
        "request_id", (F.col("_base") + F.col("rank")).alias("id"), *[c for c in turns.columns if c not in ("request_id", "finished_at")])
