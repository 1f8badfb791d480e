"""Gate outcomes and model contexts for a stream of conversation events.

Events mostly arrive in ``seq`` order. Each conversation then needs only a small
state: whether it exists, its status, its last ``n`` turns and the latest few
seqs, by which replayed events are recognised. An event that arrives after
later ones of its conversation may change what those meant. From then on the
conversation is folded again from the stored events by the batch job whenever
it gets new ones, and rows that came out differently are written again. The
newest row of every message counts, so any order and split of the events ends
with the batch job's result.

State never times out, since a conversation can resume at any time.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parlance.operators.conversations import message_contexts
from parlance.operators.transcripts import CONTEXT_MESSAGES, SYSTEM_PROMPT
from parlance.session import materialize, ship_by_value
from parlance.sources.tables import path_exists

OUTPUT_SCHEMA = "seq long, conversation_id string, outcome string, context array<struct<role:string,content:string>>"
EVENT_SCHEMA = "seq long, conversation_id string, kind string, content string"
STATE_SCHEMA = "status string, turns string, seen string, disordered boolean"
STEP_SCHEMA = EVENT_SCHEMA + ", disordered boolean, outcome string, context array<struct<role:string,content:string>>"
#: Latest seqs a conversation remembers; an older copy counts as a late event, which costs time but changes nothing.
SEEN = 64
#: Folders that conversations are dealt to, so that folding one again reads a part of the stored events.
BUCKETS = 32


def _apply(events: pd.DataFrame, status: str | None, turns: list, n: int, system_prompt: str):
    """Outcome and context of each event in order, and the status and turns after them."""
    results = []
    for kind, content in zip(events["kind"], events["content"]):
        outcome = context = None
        if kind == "create":
            status = status or "active"
        elif kind in ("cancel", "resume"):
            status = status and ("cancelled" if kind == "cancel" else "active")
        elif kind == "reply" and status:
            turns = [*turns, ["assistant", content or ""]][-n:]
        elif kind == "message":
            outcome = ("invalid" if content is None else "not_found" if status is None
                       else "cancelled" if status == "cancelled" else "accepted")
            if outcome == "accepted":
                turns = [*turns, ["user", content]][-n:]
                context = [{"role": r, "content": c} for r, c in [("system", system_prompt), *turns]]
        results.append((outcome, context))
    return results, status, turns


def conversation_state_fn(n: int = CONTEXT_MESSAGES, system_prompt: str = SYSTEM_PROMPT):
    columns = [c.split()[0] for c in STEP_SCHEMA.split(", ")]

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        status, turns, seen, disordered = state.get if state.exists else (None, "[]", "[]", False)
        turns, seen = json.loads(turns), json.loads(seen)
        events = pd.concat(list(frames), ignore_index=True).drop_duplicates("seq").sort_values("seq")
        events = events[~events["seq"].isin(seen)].astype({"content": object})
        events["content"] = events["content"].where(events["content"].notna(), None)
        disordered = disordered or bool(seen and len(events) and events["seq"].iloc[0] < seen[-1])
        results = [(None, None)] * len(events)
        if disordered:
            turns = []
        else:
            results, status, turns = _apply(events, status, turns, n, system_prompt)
        seen = sorted([*seen, *events["seq"].tolist()])[-SEEN:]
        state.update((status, json.dumps(turns), json.dumps(seen), disordered))
        events["disordered"] = disordered
        events["outcome"], events["context"] = ([r[i] for r in results] for i in (0, 1))
        yield events[columns]

    return step


class ConversationSink:
    """``foreachBatch`` target that stores each micro-batch's events and results
    under ``out``, in folders of its own.

    A micro-batch that runs again after a failure writes the same rows to the
    same folders.
    """

    def __init__(self, out: str, n: int = CONTEXT_MESSAGES, system_prompt: str = SYSTEM_PROMPT):
        self.out, self.n, self.system_prompt = out, n, system_prompt

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        rows = materialize(rows.withColumn("bucket", F.pmod(F.xxhash64("conversation_id"), F.lit(BUCKETS)).cast("int")))
        if rows.isEmpty():
            return
        events = os.path.join(self.out, "events")
        rows.select("seq", "conversation_id", "kind", "content", "bucket").repartition("bucket").write.mode("overwrite").partitionBy(
            "bucket").parquet(os.path.join(events, f"batch={batch_id}"))
        results = rows.where("kind = 'message' and not disordered").select("seq", "conversation_id", "outcome", "context")
        late = rows.where("disordered").groupBy("conversation_id", "bucket").agg(F.min("seq").alias("since"))
        buckets = [r["bucket"] for r in late.select("bucket").distinct().collect()]
        if buckets:
            stored = rows.sparkSession.read.schema(EVENT_SCHEMA + ", batch long, bucket int").parquet(events)
            stored = stored.where(F.col("bucket").isin(buckets) & (F.col("batch") <= batch_id)).join(late, "conversation_id", "left_semi")
            again = message_contexts(stored.select("seq", "conversation_id", "kind", "content"), self.n, self.system_prompt)
            # Nothing before a conversation's first new event can have changed.
            results = results.unionByName(again.join(late, "conversation_id").where("seq >= since").select(*results.columns))
        results.write.mode("overwrite").parquet(os.path.join(self.out, "results", f"batch={batch_id}"))


def start_stream_conversations(events_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                               n: int = CONTEXT_MESSAGES, system_prompt: str = SYSTEM_PROMPT):
    """Start the job over a stream of conversation events; read it with ``stored_contexts``."""
    ship_by_value(sys.modules[__name__])
    steps = events_stream.select("seq", "conversation_id", "kind", "content").groupBy("conversation_id").applyInPandasWithState(
        conversation_state_fn(n, system_prompt), outputStructType=STEP_SCHEMA, stateStructType=STATE_SCHEMA,
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
    writer = steps.writeStream.foreachBatch(ConversationSink(out, n, system_prompt)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_contexts(spark: SparkSession, out: str) -> DataFrame:
    """``seq``, ``conversation_id``, ``outcome`` and, for accepted messages, the
    model ``context`` of every message event so far."""
    folder = os.path.join(out, "results")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    rows = spark.read.schema(OUTPUT_SCHEMA + ", batch long").parquet(folder)
    newest = rows.groupBy("seq").agg(F.max_by(F.struct("conversation_id", "outcome", "context"), "batch").alias("newest"))
    return newest.select("seq", "newest.*")
