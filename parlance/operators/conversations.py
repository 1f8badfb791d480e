"""Conversation state folded from the append-only event log.

Events (create, message, reply, cancel, resume) apply per conversation in
``seq`` order; rows repeating a ``seq`` are copies of one event. A create for
an id not yet created creates it (later creates are ignored); before that,
other events do nothing. Cancel and resume set the status and move
``updated_at`` even when nothing changes. A message with content is accepted
unless the conversation is cancelled; replies are never gated, because
cancelling does not stop a call already in flight.

The fold is a per-conversation running state, computed with windows over
``(conversation, block)`` and a carry between blocks (see
``operators.windows``), so one busy conversation never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.session import materialize
from parlance.operators.transcripts import CONTEXT_MESSAGES, SYSTEM_PROMPT, context_windows, summary_of
from parlance.operators.windows import (
    BLOCK,
    DEFAULT_MAX_ROWS,
    HALO,
    SPLIT,
    hot_keys,
    key_window,
    last_before,
    own_rows,
    split_hot_keys,
)

# Values a create event falls back to when it gives none, and the two statuses.
DEFAULT_TITLE = "New conversation"
DEFAULT_PROVIDER = "mock"
DEFAULT_MODEL = "mock-chat"
ACTIVE, CANCELLED = "active", "cancelled"
# Gate outcomes of a message event.
ACCEPTED, NOT_FOUND, INVALID = "accepted", "not_found", "invalid"

KEY, ORDER = "conversation_id", "seq"
THREAD_COLUMNS = ["id", "title", "provider", "model", "status", "summary", "created_at", "updated_at", "last_message_at"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event: rows repeating a ``seq`` are copies."""
    return events.dropDuplicates([ORDER])


def _kind(k: str) -> Column:
    return F.col("kind") == F.lit(k)


def fold_events(events: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Each distinct event with the state in force just before it.

    Adds ``created_before`` (the conversation exists: a create with a smaller
    seq, or a stored thread), ``first_create`` (this is the conversation's
    creating event), ``status_before`` (status after the applied events
    before it, null before creation) and ``outcome`` for messages: 'invalid',
    'not_found', 'cancelled' or 'accepted'. Creates after the first change
    nothing, so they do not reopen a cancelled conversation.
    """
    return _fold(events, max_rows)[0]


def _fold(e: DataFrame, max_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """``fold_events``, also returning the hot-key table.

    Copies of an event share its conversation and seq, so they are adjacent
    in the fold's own ordered window; keeping a row only when its seq
    differs from the previous row's removes them without a separate shuffle
    by seq. When ``e`` carries ``_known`` and ``_stored_status`` (events
    joined to stored threads), a stored conversation starts created with its
    stored status.
    """
    stored = "_known" in e.columns
    hot = hot_keys(e, KEY, ORDER, max_rows)
    blocked = split_hot_keys(e, KEY, ORDER, 0, max_rows, hot=hot)
    previous = F.lag(ORDER).over(key_window(KEY, ORDER))
    blocked = blocked.withColumn("_copy", F.coalesce(previous == F.col(ORDER), F.lit(False)))
    blocked = blocked.filter(~F.col("_copy")).drop("_copy")
    step1 = last_before(blocked, KEY, ORDER, {
        "_created": F.when(_kind("create"), F.lit(True)),
    }, split=hot is not None)
    created = F.coalesce(F.col("_created"), F.lit(False))
    if stored:
        created = created | F.coalesce(F.col("_known"), F.lit(False))
    step1 = step1.withColumn("created_before", created).withColumn("first_create", _kind("create") & ~F.col("created_before"))
    applied_switch = (
        F.when(F.col("first_create"), F.lit(ACTIVE))
        .when(F.col("created_before") & _kind("cancel"), F.lit(CANCELLED))
        .when(F.col("created_before") & _kind("resume"), F.lit(ACTIVE))
    )
    step2 = last_before(step1, KEY, ORDER, {"status_before": applied_switch}, split=hot is not None)
    if stored:
        step2 = step2.withColumn("status_before", F.coalesce(F.col("status_before"), F.col("_stored_status")))
    outcome = (
        F.when(F.col("content").isNull(), F.lit(INVALID))
        .when(~F.col("created_before"), F.lit(NOT_FOUND))
        .when(F.col("status_before") == F.lit(CANCELLED), F.lit(CANCELLED))
        .otherwise(F.lit(ACCEPTED))
    )
    folded = step2.withColumn("outcome", F.when(_kind("message"), outcome)).drop(
        "_created", "_known", "_stored_status", BLOCK, HALO, SPLIT
    )
    return folded, hot


def gate_messages(events: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per message event: the outcome under the state in force when it arrived."""
    return fold_events(events, max_rows).filter(_kind("message")).select(ORDER, KEY, "outcome")


def _accepted() -> Column:
    return F.coalesce(F.col("outcome") == F.lit(ACCEPTED), F.lit(False))


def message_contexts(events: DataFrame, n: int = CONTEXT_MESSAGES, system_prompt: str = SYSTEM_PROMPT,
                     max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per message event: its outcome and, when accepted, the model context."""
    folded = materialize(fold_events(events.select(ORDER, KEY, "kind", "content"), max_rows))
    turns = folded.filter(_accepted() | (_kind("reply") & F.col("created_before"))).select(
        F.col(ORDER).alias("id"), KEY, F.when(_kind("reply"), F.lit("assistant")).otherwise(F.lit("user")).alias("role"),
        F.coalesce("content", F.lit("")).alias("content"))
    contexts = context_windows(turns, n, system_prompt, max_rows).select(F.col("id").alias(ORDER), "context")
    return folded.filter(_kind("message")).select(ORDER, KEY, "outcome").join(contexts, on=ORDER, how="left")


def create_conversations(events: DataFrame) -> DataFrame:
    """New active conversations from each id's first create event."""
    creates = distinct_events(events).filter(_kind("create"))
    first = creates.groupBy(KEY).agg(F.min(F.struct(ORDER, "ts", "title", "provider", "model")).alias("c"))
    return _new_thread(first)


def _created_from_fold(folded: DataFrame) -> DataFrame:
    """The creating event of each conversation, already marked by the fold."""
    first = folded.filter(F.col("first_create")).select(KEY, F.struct(ORDER, "ts", "title", "provider", "model").alias("c"))
    return _new_thread(first)


def _new_thread(first: DataFrame) -> DataFrame:
    return first.select(
        F.col(KEY).alias("id"),
        F.when(F.col("c.title").isNull() | (F.col("c.title") == F.lit("")), F.lit(DEFAULT_TITLE)).otherwise(F.col("c.title")).alias("title"),
        F.coalesce(F.col("c.provider"), F.lit(DEFAULT_PROVIDER)).alias("provider"),
        F.coalesce(F.col("c.model"), F.lit(DEFAULT_MODEL)).alias("model"),
        F.lit(ACTIVE).alias("status"),
        F.lit("").alias("summary"),
        F.col("c.ts").alias("created_at"),
        F.col("c.ts").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("last_message_at"),
    )


def conversation_status(events: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per conversation named in the log: status after its applied create,
    cancel and resume events ('not_found' without a create), the time of the
    last applied one and the number of applied cancels and resumes."""
    folded = fold_events(events, max_rows)
    switch = F.col("first_create") | (F.col("created_before") & F.col("kind").isin("cancel", "resume"))
    switch_order = F.when(switch, F.col(ORDER))
    agg = folded.groupBy(KEY).agg(
        F.max_by(F.when(_kind("cancel"), F.lit(CANCELLED)).otherwise(F.lit(ACTIVE)), switch_order).alias("_status"),
        F.max_by("ts", switch_order).alias("changed_at"),
        F.count(F.when(switch & ~F.col("first_create"), 1)).alias("changes"),
        F.max(F.col("first_create").cast("int")).alias("_created"),
    )
    created = F.col("_created") == 1
    return agg.select(
        KEY,
        F.when(created, F.col("_status")).otherwise(F.lit(NOT_FOUND)).alias("status"),
        F.when(created, F.col("changed_at")).alias("changed_at"),
        F.when(created, F.col("changes")).otherwise(F.lit(0)).cast("long").alias("changes"),
    )


def stored_turns(folded: DataFrame, threads: DataFrame) -> DataFrame:
    """Accepted messages and replies to created conversations as stored
    turns: ``id`` is the event's seq (unique and rising with it)."""
    is_user = _accepted()
    is_reply = _kind("reply") & F.col("created_before")
    t = threads.select(F.col("id").alias(KEY), F.col("provider").alias("_tp"), F.col("model").alias("_tm"))
    turns = folded.filter(is_user | is_reply).join(t, on=KEY, how="left")
    user = _kind("message")
    return turns.select(
        F.col(ORDER).alias("id"),
        ORDER,
        KEY,
        F.when(user, F.lit("user")).otherwise(F.lit("assistant")).alias("role"),
        F.when(user, F.col("content")).otherwise(F.coalesce(F.col("content"), F.lit(""))).alias("content"),
        F.date_trunc("second", F.col("ts")).alias("created_at"),
        F.when(~user, F.coalesce(F.col("provider"), F.col("_tp"))).alias("provider"),
        F.when(~user, F.coalesce(F.col("model"), F.col("_tm"))).alias("model"),
        F.col("ts").alias("_ts"),
    )


def messages_from_events(events: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    folded = fold_events(events, max_rows)
    return stored_turns(folded, _created_from_fold(folded)).drop("_ts")


def _reply_summaries(turns: DataFrame, n: int, max_rows: int, hot) -> DataFrame:
    """Summary after each reply marked ``_event`` from the ``n`` stored turns
    before it (earlier stored turns are context only)."""
    t = turns.select(F.col(ORDER).alias("_o"), KEY, "role", "content", "_event")
    blocked = split_hot_keys(t, KEY, "_o", n, max_rows, hot=hot)
    frame = key_window(KEY, "_o").rowsBetween(-n, 0)
    with_turns = blocked.select(
        "*",
        F.collect_list(F.when(F.col("role") == "user", F.col("content"))).over(frame).alias("_users"),
        F.collect_list(F.when(F.col("role") == "assistant", F.col("content"))).over(frame).alias("_replies"),
    )
    return (
        own_rows(with_turns).filter((F.col("role") == "assistant") & F.col("_event"))
        .select(F.col("_o").alias(ORDER), KEY, summary_of(F.col("_users"), F.col("_replies")).alias("summary"))
    )


def conversation_snapshot(events: DataFrame, n: int = CONTEXT_MESSAGES, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """The current conversations table folded from the whole event log."""
    folded, hot = _fold(events, max_rows)
    folded = materialize(folded)
    created = _created_from_fold(folded)
    return _fold_into(created, folded, stored_turns(folded, created), n, max_rows, hot=hot)


def _fold_into(threads: DataFrame, folded: DataFrame, turns: DataFrame, n: int, max_rows: int,
               prior_turns: DataFrame | None = None, hot=True) -> DataFrame:
    """Apply the folded events to ``threads`` (one row per conversation)."""
    applies = F.col("created_before") & (
        F.col("kind").isin("cancel", "resume", "reply") | _accepted()
    )
    switch = F.col("created_before") & F.col("kind").isin("cancel", "resume")
    changes = folded.filter(applies).groupBy(KEY).agg(
        F.max_by("ts", ORDER).alias("_updated_at"),
        F.max_by(F.when(_kind("cancel"), F.lit(CANCELLED)).otherwise(F.lit(ACTIVE)), F.when(switch, F.col(ORDER))).alias("_status"),
        F.max_by("ts", F.when(_accepted(), F.col(ORDER))).alias("_last_message_at"),
    )
    summary_turns = turns.select(ORDER, KEY, "role", "content", F.lit(True).alias("_event"))
    if prior_turns is not None:
        summary_turns = prior_turns.withColumn("_event", F.lit(False)).unionByName(summary_turns)
    summaries = _reply_summaries(summary_turns, n, max_rows, hot)
    last_summary = summaries.groupBy(KEY).agg(F.max_by("summary", ORDER).alias("_summary"))
    out = threads.join(changes.withColumnRenamed(KEY, "id"), on="id", how="left").join(
        last_summary.withColumnRenamed(KEY, "id"), on="id", how="left"
    )
    return out.select(
        "id", "title", "provider", "model",
        F.coalesce("_status", "status").alias("status"),
        F.coalesce("_summary", "summary").alias("summary"),
        "created_at",
        F.coalesce("_updated_at", "updated_at").alias("updated_at"),
        F.coalesce("_last_message_at", "last_message_at").alias("last_message_at"),
    )


def apply_conversation_events(threads: DataFrame, messages: DataFrame, events: DataFrame,
                              n: int = CONTEXT_MESSAGES, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Upsert: stored conversations changed by their events, plus the
    conversations the events create; nothing is deleted.

    Stored threads count as created before any event, with their stored
    status; their stored turns precede the new ones. Summaries look back at
    most ``n`` turns, so only each conversation's last ``n`` stored turns are
    carried in.
    """
    base, folded, hot, turns = _events_on_store(threads, events, max_rows)
    return _fold_into(base, folded, turns, n, max_rows, prior_turns=prior_turns(threads, messages, folded, n), hot=hot)


def prior_turns(threads: DataFrame, messages: DataFrame, folded: DataFrame, n: int) -> DataFrame:
    """The last ``n`` stored turns of each stored conversation, ordered by id
    and below every event of ``folded``."""
    min_seq = folded.agg(F.coalesce(F.min(ORDER), F.lit(0)).alias("_m"))
    newest = Window.partitionBy(KEY).orderBy(F.col("id").desc())
    return (
        messages.join(threads.select(F.col("id").alias(KEY)), on=KEY, how="left_semi")
        .select("id", KEY, "role", "content")
        .withColumn("_rn", F.row_number().over(newest))
        .filter(F.col("_rn") <= n)
        .crossJoin(F.broadcast(min_seq))
        .select((F.col("_m") - F.col("_rn")).alias(ORDER), KEY, "role", "content")
    )


def _events_on_store(threads: DataFrame, events: DataFrame, max_rows: int):
    """(threads plus created ones, folded events, hot keys, stored turns) for
    events applied on top of stored conversations."""
    stored = threads.select(F.col("id").alias(KEY), F.lit(True).alias("_known"), F.col("status").alias("_stored_status"))
    evts = events.join(stored, on=KEY, how="left")
    folded, hot = _fold(evts, max_rows)
    folded = materialize(folded)
    # Stored conversations count as created, so the fold marks a creating
    # event only for conversations the events themselves create.
    base = threads.select(*THREAD_COLUMNS).unionByName(_created_from_fold(folded))
    return base, folded, hot, stored_turns(folded, base)


def continue_snapshot(state: DataFrame, events: DataFrame, n: int = CONTEXT_MESSAGES,
                      max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """The snapshot after ``events``, from the snapshot before them.

    Besides the thread columns a row of ``state`` carries what later events may
    depend on: ``last_seq``, the last event applied, and ``turns``, the last
    ``n`` stored turns, oldest first. Events up to ``last_seq`` are already in
    the state and change nothing, so the same events may be given again.
    """
    applied = state.select(F.col("id").alias(KEY), "last_seq")
    fresh = events.join(applied, on=KEY, how="left").filter(F.col("last_seq").isNull() | (F.col(ORDER) > F.col("last_seq"))).drop("last_seq")
    messages = state.select(F.col("id").alias(KEY), F.posexplode("turns").alias("id", "_turn")).select("id", KEY, "_turn.*")
    base, folded, hot, turns = _events_on_store(state, fresh, max_rows)
    before = prior_turns(state, messages, folded, n)
    threads = _fold_into(base, folded, turns, n, max_rows, prior_turns=before, hot=hot)
    newest = Window.partitionBy(KEY).orderBy(F.col(ORDER).desc())
    tails = (
        before.unionByName(turns.select(ORDER, KEY, "role", "content"))
        .withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= n)
        .groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct(ORDER, "role", "content"))).alias("_turns"))
        .select(F.col(KEY).alias("id"), F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("turns"))
    )
    last = folded.groupBy(F.col(KEY).alias("id")).agg(F.max(ORDER).alias("_last"))
    return (
        threads.join(tails, on="id", how="left").join(last, on="id", how="left").join(state.select("id", "last_seq"), on="id", how="left")
        .select(*THREAD_COLUMNS, F.coalesce("_last", "last_seq").alias("last_seq"),
                F.coalesce("turns", F.array().cast("array<struct<role:string,content:string>>")).alias("turns"))
    )


def event_turns(threads: DataFrame, events: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Turns the events store for stored or newly created conversations
    (``id`` = the event's seq)."""
    return _events_on_store(threads, events, max_rows)[3].drop("_ts")


def append_user_messages(threads: DataFrame, messages: DataFrame, events: DataFrame,
                         max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """The user turns that accepted messages add to ``chat_messages``: null
    provider, model, token count and latency, ``{}`` metadata, and ids above
    every stored id rising with the event seq. Rejected messages add nothing."""
    users = event_turns(threads, events, max_rows).filter(F.col("role") == "user")
    base = messages.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    first = users.agg(F.min(ORDER).alias("_first"))
    return users.crossJoin(F.broadcast(base)).crossJoin(F.broadcast(first)).select(
        (F.col("_base") + F.lit(1) + F.col(ORDER) - F.col("_first")).alias("id"),
        KEY, "role", "content", "created_at",
        F.lit(None).cast("string").alias("provider"), F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("long").alias("token_count"), F.lit(None).cast("long").alias("latency_ms"),
        F.lit("{}").alias("metadata_json"),
    )


def conversation_turn_latency(events: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """How long each reply took: for every stored reply whose previous stored
    turn is a user message, the seconds between the two events' times.

    A negative wait means the reply's event time precedes the message's
    (client clocks are not checked)."""
    folded, hot = _fold(events, max_rows)
    turns = stored_turns(folded, _created_from_fold(folded)).select(ORDER, KEY, "role", "_ts")
    blocked = split_hot_keys(turns, KEY, ORDER, 1, max_rows, hot=hot)
    w = key_window(KEY, ORDER)
    paired = own_rows(
        blocked.withColumn("_prev_role", F.lag("role").over(w))
        .withColumn("_prev_seq", F.lag(ORDER).over(w))
        .withColumn("_prev_ts", F.lag("_ts").over(w))
    )
    return paired.filter((F.col("role") == "assistant") & (F.col("_prev_role") == "user")).select(
        ORDER, KEY, F.col("_prev_seq").alias("message_seq"),
        ((F.unix_micros("_ts") - F.unix_micros("_prev_ts")) / F.lit(1_000_000.0)).alias("wait_seconds"),
    )


# Reference SQL (DuckDB) over a view named conversation_events.
CREATE_CONVERSATIONS_SQL = """
SELECT conversation_id AS id,
       CASE WHEN title IS NULL OR title = '' THEN 'New conversation' ELSE title END AS title,
       coalesce(provider, 'mock') AS provider,
       coalesce(model, 'mock-chat') AS model,
       'active' AS status, '' AS summary, ts AS created_at, ts AS updated_at,
       CAST(NULL AS TIMESTAMPTZ) AS last_message_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY seq) AS rn
  FROM (SELECT DISTINCT * FROM conversation_events) WHERE kind = 'create')
WHERE rn = 1
"""
