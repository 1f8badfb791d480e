import datetime as dt
import json
import random
import sys

import pytest

from parlance.functions.mock_model import mock_client
from parlance.jobs.inference import answer_waiting_messages
from parlance.operators.answering import answer, waiting_turns
from parlance.operators.transcripts import SYSTEM_PROMPT
from parlance.plans.store import write_new
from parlance.plans.turns import process_turns
from parlance.session import ship_by_value


def make_model():
    # A made-up model for the test: it reports the last reply it saw and
    # fails on messages containing "fail".
    def generate(messages, model):
        latest = messages[-1]["content"]
        if "fail" in latest:
            raise RuntimeError("model failed")
        seen = [m["content"] for m in messages if m["role"] == "assistant"]
        return f"re:{latest}|saw:{seen[-1] if seen else '-'}", {"total_tokens": len(messages)}

    return generate


def _t(i):
    return dt.datetime(2026, 3, 2, 0, 0, i)


@pytest.mark.parametrize("max_rows", [2, 1000])
def test_turns_run_in_order_with_replies_in_context(spark, tmp_path, max_rows):
    ship_by_value(sys.modules[__name__])
    root = str(tmp_path / "root")
    threads = spark.createDataFrame(
        [("s", "T", "openai", "m", "active", "", _t(0), _t(0), None),
         ("x", "X", "mock", "m", "cancelled", "", _t(0), _t(0), None)],
        "id string, title string, provider string, model string, status string, summary string, "
        "created_at timestamp, updated_at timestamp, last_message_at timestamp",
    )
    messages = spark.createDataFrame(
        [(1, "s", "user", "old", _t(0), None, None, None, None, "{}"),
         (2, "s", "assistant", "old-reply", _t(0), "openai", "m", None, None, "{}")],
        "id long, conversation_id string, role string, content string, created_at timestamp, provider string, "
        "model string, token_count long, latency_ms long, metadata_json string",
    )
    events = spark.createDataFrame([
        (10, "s", "message", _t(10), None, None, None, "a"),
        (11, "s", "message", _t(11), None, None, None, "b"),
        (12, "s", "message", _t(12), None, None, None, "fail now"),
        (13, "s", "message", _t(13), None, None, None, "c"),
        (14, "n", "create", _t(14), None, None, None, None),
        (15, "n", "message", _t(15), None, None, None, "x"),
        (16, "n", "cancel", _t(16), None, None, None, None),
        (17, "n", "message", _t(17), None, None, None, "blocked"),
        (18, "z", "message", _t(18), None, None, None, "nobody"),
        (19, "x", "message", _t(19), None, None, None, "still cancelled"),
    ], "seq long, conversation_id string, kind string, ts timestamp, title string, provider string, model string, content string")
    write_new(threads, root, "chat_threads")
    write_new(messages, root, "chat_messages")
    events.write.parquet(f"{root}/conversation_events.parquet")
    clients = {"openai": make_model, "anthropic": make_model, "mock": make_model}
    out = process_turns(spark, root, str(tmp_path / "out"), clients, max_rows=max_rows)
    outcomes = {r["seq"]: r["outcome"] for r in out["outcomes"].collect()}
    assert outcomes == {10: "accepted", 11: "accepted", 12: "accepted", 13: "accepted", 15: "accepted",
                        17: "cancelled", 18: "not_found", 19: "cancelled"}
    calls = {r["input_text"]: r for r in out["calls"].collect()}
    assert calls["a"]["output_text"] == "re:a|saw:old-reply"
    assert calls["b"]["output_text"] == "re:b|saw:re:a|saw:old-reply"
    assert calls["fail now"]["status"] == "error" and calls["fail now"]["error_type"] == "RuntimeError"
    assert calls["c"]["output_text"].startswith("re:c|saw:re:b")
    lines = [json.loads(r["line"]) for r in out["telemetry"].collect()]
    assert sorted(line["status"] for line in lines) == ["error", "success", "success", "success", "success"]
    new = out["messages"].collect()
    assert sum(1 for m in new if m["role"] == "user") == 5 and sum(1 for m in new if m["role"] == "assistant") == 4
    assert min(m["id"] for m in new) > 2
    threads_out = {r["id"]: r for r in out["threads"].collect()}
    assert threads_out["n"]["status"] == "cancelled" and threads_out["x"]["status"] == "cancelled"
    assert "re:c" in threads_out["s"]["summary"]


def test_rerun_calls_no_model(spark, tmp_path):
    ship_by_value(sys.modules[__name__])
    root = str(tmp_path / "root")
    threads = spark.createDataFrame(
        [("s", "T", "openai", "m", "active", "", _t(0), _t(0), None)],
        "id string, title string, provider string, model string, status string, summary string, "
        "created_at timestamp, updated_at timestamp, last_message_at timestamp",
    )
    messages = spark.createDataFrame(
        [], "id long, conversation_id string, role string, content string, created_at timestamp, provider string, "
        "model string, token_count long, latency_ms long, metadata_json string",
    )
    events = spark.createDataFrame(
        [(i, "s", "message", _t(i), None, None, None, f"m{i}") for i in range(1, 5)],
        "seq long, conversation_id string, kind string, ts timestamp, title string, provider string, model string, content string",
    )
    write_new(threads, root, "chat_threads")
    write_new(messages, root, "chat_messages")
    events.write.parquet(f"{root}/conversation_events.parquet")
    clients = {"openai": make_model, "anthropic": make_model, "mock": make_model}
    out = str(tmp_path / "out")
    first = sorted((r["input_text"], r["finished_at"]) for r in process_turns(spark, root, out, clients)["calls"].collect())
    again = sorted((r["input_text"], r["finished_at"]) for r in process_turns(spark, root, out, clients)["calls"].collect())
    # The second run calls no model: the first one committed its answers.
    assert first == again and len(first) == 4


def answered_one_by_one(turns, n, generate):
    """{seq: (context, reply)} of waiting turns, a conversation at a time."""
    found = {}
    for cid in {t[1] for t in turns}:
        own, history = sorted(t for t in turns if t[1] == cid), []
        for i, (seq, _, role, content, new) in enumerate(own):
            history.append({"role": role, "content": content})
            if new and role == "user" and (i + 1 == len(own) or own[i + 1][2] == "user"):
                context = [{"role": "system", "content": SYSTEM_PROMPT}, *history[-n:]]
                found[seq] = generate(context, "m")[0]
                history.append({"role": "assistant", "content": found[seq]})
    return found


@pytest.mark.parametrize("n,max_rows", [(1, 1000), (3, 1000), (3, 4), (8, 10)])
def test_waiting_turns_see_what_they_would_one_by_one(spark, n, max_rows):
    ship_by_value(sys.modules[__name__])
    rng = random.Random(n)
    # Made-up turns; one conversation holds most of them.
    turns = [(i, rng.choice("aaaab"), rng.choice(["user", "assistant"]), f"t{i}", i > 20) for i in range(150)]
    df = spark.createDataFrame(turns, "seq long, conversation_id string, role string, content string, new boolean")
    waiting = waiting_turns(df, n, max_rows).selectExpr("*", "'p' AS provider", "'m' AS model", "'mock' AS route")
    rows = answer(waiting, {"mock": make_echo}, n).collect()
    assert {r["seq"]: r["output_text"] for r in rows} == answered_one_by_one(turns, n, make_echo())
    assert len(rows) > 10


def make_echo():
    # A made-up model for the test: its reply holds a digest of all it was given.
    def generate(messages, model):
        import hashlib

        return hashlib.sha256(repr([(m["role"], m["content"]) for m in messages]).encode()).hexdigest()[:12], {}

    return generate


def test_answered_messages_are_not_sent_again(spark, sf001):
    from parlance.sources import read_table
    from tests import plain

    events = [r.asDict() for r in read_table(spark, sf001, "conversation_events").collect()]
    _, stored, _ = plain.fold(events)
    turns = [(seq, cid, role, content, True) for cid, own in stored.items() for role, content, seq in own]
    want = answered_one_by_one(turns, 8, mock_client())
    got = answer_waiting_messages(spark, sf001).collect()
    assert {r["seq"]: r["text"] for r in got} == want and len(got) == len(want) > 0
    assert all(r["total_tokens"] - r["prompt_tokens"] - r["completion_tokens"] in (0, 1) for r in got)


def test_mock_model_repeats_on_request():
    def ask(*texts):
        return mock_client()([{"role": "system", "content": "s"}, *({"role": "user", "content": t} for t in texts)], "m")[0]

    assert ask("blue", "What did I JUST say?!") == "You said: blue"
    assert ask("what did i just say") == ask("", "what did i just say") == "I don't see an earlier user message to repeat."
    assert ask("") == ("I am a lightweight local mock model. You said: . I am keeping the last turns in context: none yet. "
                       "Ask a follow-up and I will continue the thread.")


def test_bulk_calls_keep_going_after_failures(spark):
    from parlance.operators.inference import batch_infer

    ship_by_value(sys.modules[__name__])

    def unreachable():
        raise ConnectionError("no such provider")

    rows = [(1, "c", "OpenAI", "m", "openai", ["hello"]), (2, "c", "OpenAI", "m", "openai", ["hello", "please fail"]),
            (3, "d", "mock", "m", "mock", ["hello"])]
    contexts = spark.createDataFrame(
        [(*r[:5], [("system", "s"), *(("user", t) for t in r[5])]) for r in rows],
        "id long, conversation_id string, provider string, model string, route string, context array<struct<role:string,content:string>>")
    got = {(r["conversation_id"], r["input_text"]): r for r in batch_infer(contexts, {"openai": make_model, "mock": unreachable}).collect()}
    fine, failed, unmade = got["c", "hello"], got["c", "please fail"], got["d", "hello"]
    assert (fine["status"], fine["output_text"], json.loads(fine["usage"]), fine["error_type"]) == ("success", "re:hello|saw:-", {"total_tokens": 2}, None)
    assert (failed["status"], failed["output_text"], failed["error_message"], failed["error_type"]) == ("error", "", "model failed", "RuntimeError")
    assert (unmade["status"], unmade["error_type"], unmade["provider"]) == ("error", "ConnectionError", "mock")
    assert all(r["finished_at"] >= r["started_at"] and r["latency_ms"] >= 0 for r in got.values()) and len({r["request_id"] for r in got.values()}) == 3
