"""Answering user turns that have no reply yet.

A reply belongs to the context of the turns after it, so waiting turns that
stand close together are answered one after another. Everything else runs at
once: a context holds ``n`` turns, so a waiting turn with ``n - 1`` answered
ones before it depends on no new reply and begins a run of its own. Each run is
a few rows that stream through one task; a busy conversation is many runs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.operators import inference as inf_ops
from parlance.operators.transcripts import CONTEXT_MESSAGES, SYSTEM_PROMPT
from parlance.operators.windows import DEFAULT_MAX_ROWS, key_window, last_before, own_rows, split_hot_keys
from parlance.session import ship_by_value

KEY, ORDER = "conversation_id", "seq"
ANSWER_SCHEMA = inf_ops.CALL_SCHEMA + ", seq long"


def waiting_turns(turns: DataFrame, n: int = CONTEXT_MESSAGES, max_rows: int = DEFAULT_MAX_ROWS,
                  hot: bool = True) -> DataFrame:
    """User turns whose conversation's next turn is missing or another user turn.

    ``turns`` holds ``conversation_id``, ``seq`` (its order), ``role``,
    ``content`` and ``new`` (false for turns that are context only). Returns
    ``seq``, ``conversation_id``, ``content``, ``run`` (the seq that begins
    the turn's run) and ``before``: the turns since the run's previous waiting
    one, or the last ``n - 1`` where the run begins. ``hot`` is False when no
    conversation is known to need splitting.
    """
    hot = True if hot else None
    backwards = split_hot_keys(turns.withColumn("_back", -F.col(ORDER)), KEY, "_back", 1, max_rows, hot=hot)
    following = F.lag("role").over(key_window(KEY, "_back"))
    waits = F.col("new") & (F.col("role") == "user") & ~following.eqNullSafe(F.lit("assistant"))
    marked = own_rows(backwards.withColumn("waits", waits)).drop("_back")

    turn = F.struct("role", "content", "waits")
    blocked = split_hot_keys(marked, KEY, ORDER, n - 1, max_rows, hot=hot)
    recent = F.collect_list(turn).over(key_window(KEY, ORDER).rowsBetween(-n + 1, -1)) if n > 1 else F.array().cast(
        "array<struct<role:string,content:string,waits:boolean>>")
    waiting = own_rows(blocked.withColumn("_recent", recent)).filter("waits")
    # Turns since the last waiting one, counted from the end; 0 when none of them waits.
    since = F.array_position(F.reverse(F.col("_recent.waits")), F.lit(True)).cast("int")
    before = F.when(since == 0, F.col("_recent")).otherwise(F.slice("_recent", F.size("_recent") - since + 2, since - 1))
    waiting = waiting.select(ORDER, KEY, "content", F.transform(before, lambda t: F.struct(t["role"], t["content"])).alias("before"),
                             F.when(since == 0, F.col(ORDER)).alias("_begins"))
    runs = last_before(split_hot_keys(waiting, KEY, ORDER, 0, max_rows, hot=hot), KEY, ORDER, {"_run": F.col("_begins")}, split=bool(hot))
    return runs.select(ORDER, KEY, "content", "before", F.coalesce("_begins", "_run").alias("run"))


def answer(waiting: DataFrame, clients: Mapping[str, Callable[[], inf_ops.ModelFn]], n: int = CONTEXT_MESSAGES,
           system_prompt: str = SYSTEM_PROMPT) -> DataFrame:
    """One model call for every waiting turn, in the columns of ``batch_infer`` plus ``seq``.

    ``waiting`` comes from ``waiting_turns`` and adds ``provider``, ``model``
    and ``route``. A failed call leaves its turn without a reply; the next
    turns then see none.
    """
    ship_by_value(sys.modules[__name__])
    ship_by_value(sys.modules[inf_ops.__name__])
    asked = waiting.select(inf_ops.request_id(F.col(KEY), F.col(ORDER)).alias("request_id"), KEY, "provider", "model", "route",
                           "content", "before", "run", ORDER)
    return asked.repartition(KEY, "run").sortWithinPartitions(KEY, "run", ORDER).mapInPandas(
        _in_order(dict(clients), n, system_prompt), ANSWER_SCHEMA)


def _in_order(clients: Mapping[str, Callable[[], inf_ops.ModelFn]], n: int, system_prompt: str):
    columns = [c.split()[0] for c in ANSWER_SCHEMA.split(", ")]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made: dict[str, inf_ops.ModelFn] = {}
        run, turns = None, []
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if run != (row.conversation_id, row.run):
                    run, turns = (row.conversation_id, row.run), []

                def generate(messages: list, model: str, route: str = row.route):
                    # Made inside the guarded call: a failing factory gives error rows too.
                    if route not in made:
                        made[route] = clients[route]()
                    return made[route](messages, model)

                turns += [{"role": t["role"], "content": t["content"]} for t in row.before]
                turns = [*turns, {"role": "user", "content": row.content}][-n:]
                result = inf_ops.call_model(generate, [{"role": "system", "content": system_prompt}, *turns], row.model)
                if result["status"] == "success":
                    turns.append({"role": "assistant", "content": result["output_text"]})
                out.append({"request_id": row.request_id, "conversation_id": row.conversation_id, "provider": row.provider,
                            "model": row.model, "input_text": row.content, **result, "seq": row.seq})
            yield pd.DataFrame(out, columns=columns)

    return work
