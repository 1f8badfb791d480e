import json

from pyspark.sql import functions as F

from parlance.functions.routing import route
from parlance.operators import ingest as I
from parlance.operators import providers as P
from parlance.operators import telemetry as TL
from parlance.sources import read_table
from tests import plain

RESP = "request_id string, provider string, model string, received_at timestamp, body string"


def test_routing(spark):
    names = ["OpenAI\t", "other", " anthropic ", "", None, "MOCK", "openai ", "OPENAI\x1f"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    assert [r[0] for r in df.select(route(F.col("p"))).collect()] == [plain.route(n) for n in names]


def test_request_bodies(spark, sf001):
    messages = read_table(spark, sf001, "chat_messages")
    threads = read_table(spark, sf001, "chat_threads")
    prepared = {r["id"]: r for r in P.prepare_provider_requests(messages, threads).collect()}
    thread = {r["id"]: r for r in threads.collect()}
    rows = [r.asDict() for r in messages.collect()]
    wins = plain.windows(rows, 8)
    users = [m for m in rows if m["role"] == "user"]
    assert len(prepared) == len(users)
    for m in users:
        got = prepared[m["id"]]
        t = thread.get(m["conversation_id"])
        expected_route = "not_found" if t is None else plain.route(t["provider"])
        assert got["route"] == expected_route
        ctx = [{"role": r, "content": c} for r, c in plain.context(wins[m["id"]])]
        if expected_route == "openai":
            assert json.loads(got["body"]) == {"model": t["model"], "messages": ctx, "temperature": 0.4}
        elif expected_route == "anthropic":
            assert json.loads(got["body"]) == {
                "model": t["model"], "max_tokens": 1024, "system": plain.SYSTEM_PROMPT,
                "messages": [c for c in ctx if c["role"] != "system"],
            }
        else:
            assert got["body"] is None


def _responses(spark, rows):
    import datetime as dt

    return spark.createDataFrame([(rid, prov, "m", dt.datetime(2026, 3, 2), body) for rid, prov, body in rows], RESP)


def test_response_parsing_cases(spark):
    rows = [
        ("o1", "openai", json.dumps({"choices": [{"message": {"content": None}}], "usage": {"total_tokens": 3}})),
        ("o2", "OpenAI", json.dumps({"choices": []})),
        ("o3", "openai", json.dumps({"choices": [{"message": {"content": "a"}}, {"message": {"content": "b"}}]})),
        ("o4", "openai", json.dumps({"choices": [{"message": {"content": "x"}}], "usage": [1]})),
        ("o5", "openai", '{"choices": [{"message": {"content": "cut'),
        ("a1", "anthropic", json.dumps({"content": [{"type": "text", "text": "a"}, {"type": "tool_use", "id": 1},
                                                    {"type": "text", "text": "b"}], "usage": {"input_tokens": 5}})),
        ("a2", "Anthropic ", json.dumps({"usage": {}})),
        ("a3", "anthropic", json.dumps({"content": "text"})),
        ("a4", "anthropic", json.dumps({"content": [{"type": "text", "text": 5}]})),
        ("a5", "anthropic", json.dumps({"content": [{"type": "text"}, "bad"]})),
        ("m1", "gemini", json.dumps({"choices": [{"message": {"content": "z"}}]})),
    ]
    df = _responses(spark, rows + rows[:1])
    o = {r["request_id"]: r for r in P.parse_openai_responses(df).collect()}
    assert (o["o1"]["ok"], o["o1"]["text"], json.loads(o["o1"]["usage"])) == (True, "", {"total_tokens": 3})
    assert not o["o2"]["ok"] and o["o2"]["text"] is None
    assert (o["o3"]["ok"], o["o3"]["text"], o["o3"]["usage"]) == (True, "a", "{}")
    assert not o["o4"]["ok"] and not o["o5"]["ok"]
    a = {r["request_id"]: r for r in P.parse_anthropic_responses(df).collect()}
    assert (a["a1"]["ok"], a["a1"]["text"]) == (True, "ab")
    assert (a["a2"]["ok"], a["a2"]["text"]) == (True, "")
    assert not a["a3"]["ok"] and not a["a4"]["ok"] and not a["a5"]["ok"]
    n = {r["request_id"]: r for r in P.normalise_archived_responses(df).collect()}
    assert len(n) == 11
    assert n["m1"]["route"] == "mock" and not n["m1"]["ok"] and n["m1"]["text"] is None
    assert n["o1"]["total_tokens"] == 3 and n["a1"]["prompt_tokens"] is None
    assert all(r["text"] is not None for r in n.values() if r["ok"])


def _usage_value(text, key):
    try:
        obj = json.loads(text)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    v = obj.get(key)
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return None


def test_telemetry_payloads(spark, sf001):
    calls = read_table(spark, sf001, "model_calls")
    ok = {r["request_id"]: r for r in TL.build_telemetry(calls).collect()}
    bad = {r["request_id"]: r for r in TL.error_telemetry(calls).collect()}
    redacted = {r["request_id"]: r for r in TL.redact_pii(calls).collect()}
    for c in calls.collect():
        clean = redacted[c["request_id"]]
        if c["status"] == "success":
            p = ok[c["request_id"]]
            assert p["input_preview"] == (clean["input_text"] or "")[:180]
            assert p["output_preview"] == (clean["output_text"] or "")[:180]
            for k in ("prompt_tokens", "completion_tokens", "total_tokens"):
                assert p[k] == _usage_value(c["usage"], k)
            usage = None
            try:
                usage = json.loads(c["usage"]) if c["usage"] is not None else None
            except Exception:
                pass
            assert json.loads(p["raw_payload"]) == {
                "provider": c["provider"], "model": c["model"], "status": "success",
                "latency_ms": c["latency_ms"], "usage": usage if isinstance(usage, dict) else {},
            }
            assert p["started_at"] == plain.iso(c["started_at"])
        else:
            p = bad[c["request_id"]]
            assert p["status"] == "error" and p["output_preview"] == "" and p["total_tokens"] is None
            assert p["error_message"] == (clean["error_message"] if c["error_message"] else None)
            assert json.loads(p["raw_payload"])["usage"] == {}
            assert p["finished_at"] == plain.iso(c["finished_at"])


def test_emitted_lines_ingest_into_empty_logs(spark, sf001):
    calls = read_table(spark, sf001, "model_calls")
    lines = TL.call_telemetry_lines(calls)
    raw = lines.select(
        F.monotonically_increasing_id().alias("arrival_seq"), F.current_timestamp().alias("arrived_at"), F.col("line").alias("body")
    )
    assert all(plain.validate(r["line"])[0] for r in lines.collect())
    empty_logs = read_table(spark, "/nonexistent-folder", "inference_logs")
    empty_audit = read_table(spark, "/nonexistent-folder", "ingest_events")
    logs, _, _, rejected = I.ingest_batch(raw, empty_logs, empty_audit)
    assert rejected.count() == 0
    assert logs.count() == calls.count()
