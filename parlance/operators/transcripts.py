"""Jobs over stored conversation turns (``chat_messages``).

A conversation's turns are ordered by message id. The model context of a user
turn is the system prompt followed by the last ``n`` stored turns up to and
including it, every role counting; the window is taken before keeping user
rows, so a full window may start with an assistant turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions.text import chunks, json_escaped_length, py_list_literal
from parlance.operators.windows import (
    DEFAULT_MAX_ROWS,
    key_window,
    last_n,
    own_rows,
    positions,
    split_hot_keys,
)

# Instruction placed before every model context.
SYSTEM_PROMPT = "You are a concise, helpful assistant. Keep answers brief unless the user asks for depth."
# Turns in a model context, code points kept of a summary and of a user hint,
# and the phrase that asks the model to repeat the previous user text.
CONTEXT_MESSAGES = 8
SUMMARY_CHARS = 500
HINT_CHARS = 200
RECALL_PHRASE = "what did i just say"

KEY, ORDER = "conversation_id", "id"


def _turn(role: Column, content: Column) -> Column:
    return F.struct(role.alias("role"), content.alias("content"))


def _with_window(messages: DataFrame, lookback: int, max_rows: int) -> DataFrame:
    return split_hot_keys(messages, KEY, ORDER, lookback, max_rows)


def _last_turns(n: int) -> Column:
    """The last ``n`` turns up to this row, oldest first."""
    frame = key_window(KEY, ORDER).rowsBetween(-(n - 1), 0)
    return F.collect_list(_turn(F.col("role"), F.col("content"))).over(frame)


def with_system_prompt(turns: Column, system_prompt: str = SYSTEM_PROMPT) -> Column:
    return F.concat(F.array(_turn(F.lit("system"), F.lit(system_prompt))), turns)


def context_windows(messages: DataFrame, n: int = CONTEXT_MESSAGES, system_prompt: str = SYSTEM_PROMPT,
                    max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per user turn: ``id``, ``conversation_id`` and the model ``context``."""
    m = messages.select(ORDER, KEY, "role", "content")
    out = _with_window(m, n - 1, max_rows).withColumn("context", with_system_prompt(_last_turns(n), system_prompt))
    return own_rows(out).filter(F.col("role") == "user").select(ORDER, KEY, "context")


def _user_texts(turns: Column) -> Column:
    return F.transform(F.filter(turns, lambda t: t["role"] == "user"), lambda t: t["content"])


def user_turn_context(messages: DataFrame, n: int = CONTEXT_MESSAGES, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per user turn: its text, the previous user text inside its context
    window (earlier turns outside the window never count) and the window's
    user texts joined by spaces, cut to 200 code points."""
    m = messages.select(ORDER, KEY, "role", "content")
    users = _user_texts(_last_turns(n))
    out = _with_window(m, n - 1, max_rows).withColumn("_users", users)
    return (
        own_rows(out)
        .filter(F.col("role") == "user")
        .select(
            ORDER,
            F.col("content").alias("latest_user"),
            F.try_element_at("_users", F.lit(-2)).alias("previous_user"),
            F.substring(F.array_join("_users", " "), 1, HINT_CHARS).alias("user_hint"),
        )
    )


def recall_requested(text: Column, phrase: str = RECALL_PHRASE) -> Column:
    """Lower-case, keep only a-z, 0-9 and white space, then look for ``phrase``."""
    kept = F.regexp_replace(F.lower(text), F.lit(r"(?U)[^a-z0-9\s\x1c-\x1f]"), F.lit(""))
    return kept.contains(phrase)


def flag_recall_turns(messages: DataFrame, n: int = CONTEXT_MESSAGES, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per user turn: whether it asks to repeat what the user just said, and
    the previous user text to answer from (empty counts as none)."""
    ctx = user_turn_context(messages, n, max_rows)
    return ctx.select(
        ORDER,
        recall_requested(F.col("latest_user")).alias("recall"),
        F.nullif(F.col("previous_user"), F.lit("")).alias("previous_user"),
    )


def _escaped_length_py(text: str) -> int:
    total = 0
    for ch in text:
        cp = ord(ch)
        if ch in "\"\\\b\f\n\r\t":
            total += 2
        elif 0x20 <= cp <= 0x7E:
            total += 1
        elif cp <= 0xFFFF:
            total += 6
        else:
            total += 12
    return total


def _element_cost(role: Column, content: Column) -> Column:
    """Characters one ``{"role": ..., "content": ...}`` element adds to the
    ASCII-escaped, space-separated JSON encoding of a context."""
    return F.lit(29) + F.length(role) + json_escaped_length(content)


def estimate_tokens(messages: DataFrame, n: int = CONTEXT_MESSAGES, system_prompt: str = SYSTEM_PROMPT,
                    max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Token estimate per reply that directly follows a user turn.

    ``P`` is the length of the JSON-encoded context of that user turn and
    ``C`` the reply length; tokens are ``P div 4``, ``C div 4`` and
    ``(P + C) div 4``. ``P`` is a windowed sum of per-element lengths, so no
    context array is built.
    """
    system_cost = 29 + len("system") + _escaped_length_py(system_prompt)
    m = messages.select(ORDER, KEY, "role", "content").withColumn("_cost", _element_cost(F.col("role"), F.col("content")))
    w = key_window(KEY, ORDER)
    out = (
        _with_window(m, n, max_rows)
        .withColumn("_p", F.lit(system_cost) + F.sum("_cost").over(w.rowsBetween(-(n - 1), 0)))
        .withColumn("_prev_role", F.lag("role").over(w))
        .withColumn("_prev_p", F.lag("_p").over(w))
    )
    p, c = F.col("_prev_p"), F.length("content")
    return (
        own_rows(out)
        .filter((F.col("role") == "assistant") & (F.col("_prev_role") == "user"))
        .select(
            ORDER,
            (p / 4).cast("long").alias("prompt_tokens"),
            (c / 4).cast("long").alias("completion_tokens"),
            ((p + c) / 4).cast("long").alias("total_tokens"),
        )
    )


def summary_text(turns: Column) -> Column:
    """``User topics: [...] | Assistant replies: [...]`` over the last two user
    and last two assistant texts of ``turns``, cut to 500 code points; a role
    with no text is left out, and no text at all gives ''."""
    users = _user_texts(turns)
    replies = F.transform(F.filter(turns, lambda t: t["role"] == "assistant"), lambda t: t["content"])
    return summary_of(users, replies)


def summary_of(users: Column, replies: Column) -> Column:
    """The summary from the user texts and the assistant texts in order."""
    users, replies = last_n(users, 2), last_n(replies, 2)
    parts = F.concat_ws(
        " | ",
        F.when(F.size(users) > 0, F.concat(F.lit("User topics: "), py_list_literal(users))),
        F.when(F.size(replies) > 0, F.concat(F.lit("Assistant replies: "), py_list_literal(replies))),
    )
    return F.substring(parts, 1, SUMMARY_CHARS)


def rolling_summary(messages: DataFrame, n: int = CONTEXT_MESSAGES, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per assistant turn: the summary stored on its conversation after it,
    built from the ``n`` turns before the reply and the reply itself."""
    m = messages.select(ORDER, KEY, "role", "content")
    frame = key_window(KEY, ORDER).rowsBetween(-n, 0)
    # collect_list skips nulls, so each list holds one role's texts in order.
    out = _with_window(m, n, max_rows).select(
        "*",
        F.collect_list(F.when(F.col("role") == "user", F.col("content"))).over(frame).alias("_users"),
        F.collect_list(F.when(F.col("role") == "assistant", F.col("content"))).over(frame).alias("_replies"),
    )
    return (
        own_rows(out)
        .filter(F.col("role") == "assistant")
        .select(ORDER, KEY, summary_of(F.col("_users"), F.col("_replies")).alias("summary"))
    )


def latest_summaries(messages: DataFrame, n: int = CONTEXT_MESSAGES) -> DataFrame:
    """Per conversation with replies: the summary after its latest reply,
    from the ``n`` turns before that reply and the reply.

    Only each conversation's last ``n + 1`` turns up to its latest reply are
    kept (a top-n per conversation, limited before the shuffle too), and one
    summary is built per conversation rather than one per reply.
    """
    latest = messages.filter(F.col("role") == "assistant").groupBy(KEY).agg(F.max(ORDER).alias("_latest"))
    newest = Window.partitionBy(KEY).orderBy(F.col(ORDER).desc())
    tail = (
        messages.select(ORDER, KEY, "role", "content")
        .join(latest, on=KEY, how="inner")
        .filter(F.col(ORDER) <= F.col("_latest"))
        .withColumn("_rn", F.row_number().over(newest))
        .filter(F.col("_rn") <= n + 1)
    )
    turns = tail.groupBy(KEY).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(ORDER, "role", "content"))),
            lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")),
        ).alias("_turns")
    )
    return turns.select(F.col(KEY).alias("id"), summary_text(F.col("_turns")).alias("summary"))


def refresh_thread_summaries(threads: DataFrame, messages: DataFrame, n: int = CONTEXT_MESSAGES) -> DataFrame:
    """The latest summary of every stored conversation that has replies."""
    return latest_summaries(messages, n).join(threads.select("id"), on="id", how="left_semi")


def recent_messages(messages: DataFrame, n: int = CONTEXT_MESSAGES) -> DataFrame:
    """The last ``n`` turns of every conversation, ``position`` 1 the oldest.

    The top-n filter over ``row_number`` plans as a window group limit, which
    also runs before the shuffle, so a busy conversation ships only ``n`` rows
    per input partition.
    """
    newest = Window.partitionBy(KEY).orderBy(F.col(ORDER).desc())
    kept = messages.select(KEY, ORDER, "role", "content").withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= n)
    return kept.withColumn("position", F.row_number().over(Window.partitionBy(KEY).orderBy(ORDER))).drop("_rn")


def conversation_messages(messages: DataFrame, conversation_id: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """One conversation's transcript with ``position`` 1 for its first turn."""
    one = messages.filter(F.col(KEY) == F.lit(conversation_id))
    return positions(one, KEY, ORDER, max_rows).select(*messages.columns, "position")


def _with_next_role(messages: DataFrame, max_rows: int) -> DataFrame:
    """``messages`` with ``next_role``, the role of the conversation's next turn.

    Read from the last turn back, the next turn is the one before, which is
    what blocks of a busy conversation carry over.
    """
    blocked = split_hot_keys(messages.withColumn("_back", -F.col(ORDER)), KEY, "_back", 1, max_rows)
    return own_rows(blocked.withColumn("next_role", F.lag("role").over(key_window(KEY, "_back")))).drop("_back")


def _unanswered() -> Column:
    return (F.col("role") == "user") & (F.col("next_role").isNull() | (F.col("next_role") != "assistant"))


def unanswered_user_turns(messages: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """User turns whose next turn is not an assistant turn, or that are last."""
    turns = _with_next_role(messages.select(ORDER, KEY, "role", "created_at"), max_rows)
    return turns.filter(_unanswered()).select(ORDER, KEY, "created_at", "next_role")


def conversation_activity_stats(messages: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per conversation: turn counts, unanswered user turns, time span,
    tokens and mean reply latency."""
    turns = _with_next_role(messages.select(ORDER, KEY, "role", "created_at", "token_count", "latency_ms"), max_rows)
    is_user = F.col("role") == "user"
    is_reply = F.col("role") == "assistant"
    return turns.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(is_user, 1)).alias("user_turns"),
        F.count(F.when(is_reply, 1)).alias("assistant_turns"),
        F.count(F.when(_unanswered(), 1)).alias("unanswered_user_turns"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum(F.coalesce(F.col("token_count"), F.lit(0))).cast("long").alias("total_tokens"),
        F.avg(F.when(is_reply, F.col("latency_ms"))).alias("mean_latency_ms"),
    )


def chunk_messages(messages: DataFrame, size: int = 32) -> DataFrame:
    """Each message split into numbered ``size``-code-point chunks; empty
    content gives one empty chunk, null content none."""
    return messages.filter(F.col("content").isNotNull()).select(
        ORDER, F.posexplode(chunks(F.col("content"), size)).alias("chunk_index", "chunk")
    ).select(ORDER, F.col("chunk_index").cast("int"), "chunk")


def attach_conversation(messages: DataFrame, threads: DataFrame) -> DataFrame:
    """Per user turn: whether its conversation exists and the thread's
    provider, model and status (null when not found)."""
    t = threads.select(F.col("id").alias(KEY), "provider", "model", "status", F.lit(True).alias("found"))
    users = messages.filter(F.col("role") == "user").select(ORDER, KEY)
    return users.join(t, on=KEY, how="left").select(
        ORDER, KEY, F.coalesce(F.col("found"), F.lit(False)).alias("found"), "provider", "model", "status"
    )


# Reference SQL (DuckDB) over views named chat_messages and chat_threads.
ATTACH_CONVERSATION_SQL = """
SELECT m.id, m.conversation_id, t.id IS NOT NULL AS found, t.provider, t.model, t.status
FROM chat_messages m LEFT JOIN chat_threads t ON m.conversation_id = t.id
WHERE m.role = 'user'
"""

UNANSWERED_USER_TURNS_SQL = """
SELECT id, conversation_id, created_at, next_role FROM (
  SELECT id, conversation_id, role, created_at,
         lead(role) OVER (PARTITION BY conversation_id ORDER BY id) AS next_role
  FROM chat_messages)
WHERE role = 'user' AND (next_role IS NULL OR next_role <> 'assistant')
"""

RECENT_MESSAGES_SQL = """
SELECT conversation_id, id, role, content,
       CAST(row_number() OVER (PARTITION BY conversation_id ORDER BY id) AS INTEGER) AS position
FROM (
  SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY id DESC) AS rn FROM chat_messages)
WHERE rn <= 8
"""

CONVERSATION_ACTIVITY_STATS_SQL = """
SELECT conversation_id,
       count(*) AS messages,
       count(*) FILTER (WHERE role = 'user') AS user_turns,
       count(*) FILTER (WHERE role = 'assistant') AS assistant_turns,
       count(*) FILTER (WHERE role = 'user' AND (next_role IS NULL OR next_role <> 'assistant')) AS unanswered_user_turns,
       min(created_at) AS first_at,
       max(created_at) AS last_at,
       CAST(sum(coalesce(token_count, 0)) AS BIGINT) AS total_tokens,
       avg(latency_ms) FILTER (WHERE role = 'assistant') AS mean_latency_ms
FROM (SELECT *, lead(role) OVER (PARTITION BY conversation_id ORDER BY id) AS next_role FROM chat_messages)
GROUP BY conversation_id
"""
