import datetime as dt

from parlance.operators import conversations as C
from parlance.sources import read_table
from tests import plain

SCHEMA = "seq long, conversation_id string, kind string, ts timestamp, title string, provider string, model string, content string"


def _t(i):
    return dt.datetime(2026, 3, 2, 0, 0, i)


def _lifecycle(spark):
    rows = [
        (1, "c", "message", _t(1), None, None, None, "early"),
        (2, "c", "create", _t(2), "", None, None, None),
        (3, "c", "message", _t(3), None, None, None, "hi"),
        (4, "c", "reply", _t(4), None, None, None, "ok"),
        (5, "c", "cancel", _t(5), None, None, None, None),
        (6, "c", "message", _t(6), None, None, None, "blocked"),
        (7, "c", "resume", _t(7), None, None, None, None),
        (8, "c", "message", _t(8), None, None, None, "fails"),
        (8, "c", "message", _t(8), None, None, None, "fails"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_lifecycle_case(spark):
    events = _lifecycle(spark)
    gate = {r["seq"]: r["outcome"] for r in C.gate_messages(events).collect()}
    assert gate == {1: "not_found", 3: "accepted", 6: "cancelled", 8: "accepted"}
    for max_rows in (2, 1000):
        (snap,) = C.conversation_snapshot(events, max_rows=max_rows).collect()
        assert snap["title"] == "New conversation" and snap["provider"] == "mock" and snap["model"] == "mock-chat"
        assert snap["status"] == "active"
        assert snap["updated_at"] == _t(8) and snap["last_message_at"] == _t(8)
        assert snap["summary"] == "User topics: ['hi'] | Assistant replies: ['ok']"
    (status,) = C.conversation_status(events).collect()
    assert (status["status"], status["changed_at"], status["changes"]) == ("active", _t(7), 2)


def _events_rows(spark, root):
    return [r.asDict() for r in C.distinct_events(read_table(spark, root, "conversation_events")).collect()]


def test_fold_matches_plain_rule(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        events = read_table(spark, root, "conversation_events")
        rows = _events_rows(spark, root)
        outcomes, turns, state = plain.fold(rows)
        for max_rows in (7, 1_000_000):
            gate = {r["seq"]: r["outcome"] for r in C.gate_messages(events, max_rows).collect()}
            assert gate == outcomes
            snap = {r["id"]: r.asDict() for r in C.conversation_snapshot(events, max_rows=max_rows).drop("summary").collect()}
            assert snap == state
        stored = C.messages_from_events(events).collect()
        expected = sorted((seq, cid, role, content) for cid, ts in turns.items() for role, content, seq in ts)
        assert sorted((r["seq"], r["conversation_id"], r["role"], r["content"]) for r in stored) == expected


def test_status_and_creates(spark, sf001):
    events = read_table(spark, sf001, "conversation_events")
    rows = _events_rows(spark, sf001)
    _, _, state = plain.fold(rows)
    status = {r["conversation_id"]: r for r in C.conversation_status(events).collect()}
    assert set(status) == {r["conversation_id"] for r in rows}
    for cid, r in status.items():
        if cid in state:
            assert r["status"] == state[cid]["status"]
        else:
            assert r["status"] == "not_found" and r["changes"] == 0
    created = {r["id"]: r for r in C.create_conversations(events).collect()}
    assert set(created) == set(state)


def test_apply_events_keeps_untouched_rows(spark, sf001):
    threads = read_table(spark, sf001, "chat_threads")
    messages = read_table(spark, sf001, "chat_messages")
    events = read_table(spark, sf001, "conversation_events")
    out = {r["id"]: r.asDict() for r in C.apply_conversation_events(threads, messages, events).collect()}
    stored = {r["id"]: r.asDict() for r in threads.collect()}
    touched = {r["conversation_id"] for r in events.select("conversation_id").collect()}
    assert set(stored) <= set(out)
    for tid, row in stored.items():
        if tid not in touched:
            assert out[tid] == row
    created = {r["id"] for r in C.create_conversations(events).collect()}
    assert set(out) == set(stored) | created


def test_apply_events_to_stored_conversation(spark):
    threads = spark.createDataFrame(
        [("s", "T", "openai", "m", "active", "old", _t(0), _t(0), None)],
        "id string, title string, provider string, model string, status string, summary string, "
        "created_at timestamp, updated_at timestamp, last_message_at timestamp",
    )
    messages = spark.createDataFrame(
        [(10, "s", "user", "earlier", _t(0), None, None, None, None, "{}")],
        "id long, conversation_id string, role string, content string, created_at timestamp, provider string, "
        "model string, token_count long, latency_ms long, metadata_json string",
    )
    events = spark.createDataFrame([
        (1, "s", "create", _t(1), "ignored", None, None, None),
        (2, "s", "reply", _t(2), None, None, None, "answer"),
        (3, "s", "cancel", _t(3), None, None, None, None),
        (4, "s", "message", _t(4), None, None, None, "dropped"),
    ], SCHEMA)
    (row,) = C.apply_conversation_events(threads, messages, events).collect()
    assert row["title"] == "T" and row["status"] == "cancelled" and row["updated_at"] == _t(3)
    assert row["summary"] == "User topics: ['earlier'] | Assistant replies: ['answer']"
    assert row["last_message_at"] is None


def test_second_create_after_cancel(spark):
    events = spark.createDataFrame([
        (1, "c", "create", _t(1), "first", None, None, None),
        (2, "c", "cancel", _t(2), None, None, None, None),
        (3, "c", "create", _t(3), "second", None, None, None),
        (4, "c", "message", _t(4), None, None, None, "hello"),
    ], SCHEMA)
    # Creates after the first are ignored, so the conversation stays cancelled.
    assert {r["seq"]: r["outcome"] for r in C.gate_messages(events).collect()} == {4: "cancelled"}
    (snap,) = C.conversation_snapshot(events).collect()
    assert snap["title"] == "first" and snap["status"] == "cancelled" and snap["last_message_at"] is None
    assert C.messages_from_events(events).count() == 0
    (status,) = C.conversation_status(events).collect()
    assert status["status"] == "cancelled" and status["changes"] == 1


def test_turn_latency_matches_plain_fold(spark, sf001):
    events = read_table(spark, sf001, "conversation_events")
    rows = _events_rows(spark, sf001)
    _, turns, _ = plain.fold(rows)
    ts = {r["seq"]: r["ts"] for r in rows}
    expected = {}
    for cid, conv in turns.items():
        for (r1, _, s1), (r2, _, s2) in zip(conv, conv[1:]):
            if r1 == "user" and r2 == "assistant":
                expected[s2] = (s1, (ts[s2] - ts[s1]).total_seconds())
    for max_rows in (5, 1_000_000):
        got = {r["seq"]: (r["message_seq"], r["wait_seconds"]) for r in C.conversation_turn_latency(events, max_rows).collect()}
        assert got.keys() == expected.keys()
        assert all(got[k][0] == v[0] and abs(got[k][1] - v[1]) < 1e-6 for k, v in expected.items())


def test_append_user_messages_layout(spark, sf001):
    threads = read_table(spark, sf001, "chat_threads")
    messages = read_table(spark, sf001, "chat_messages")
    events = read_table(spark, sf001, "conversation_events")
    rows = C.append_user_messages(threads, messages, events).collect()
    max_id = max(r["id"] for r in messages.select("id").collect())
    assert rows and all(r["role"] == "user" and r["metadata_json"] == "{}" and r["provider"] is None for r in rows)
    assert min(r["id"] for r in rows) > max_id and len({r["id"] for r in rows}) == len(rows)
    # Every appended turn is an accepted message of a stored or created conversation.
    gate = {r["seq"]: r for r in C.fold_events(events).collect()}
    stored = {r["id"] for r in threads.select("id").collect()}
    contents = {(r["conversation_id"], r["content"]) for r in rows}
    for (cid, content) in contents:
        assert cid in stored or any(g["conversation_id"] == cid and g["kind"] == "create" for g in gate.values())


def test_one_conversation_by_id(spark, sf001):
    from parlance.jobs.conversations import get_conversation
    from parlance.sources import read_table

    rows = read_table(spark, sf001, "chat_threads").collect()
    for want in (rows[0], rows[-1]):
        assert get_conversation(spark, sf001, want["id"]).collect() == [want]
    assert get_conversation(spark, sf001, "no such id").collect() == []
    newest = min(rows, key=lambda r: (-r["updated_at"].timestamp(), r["id"]))
    assert get_conversation(spark, sf001).collect() == [newest]
