import json

from parlance.operators import ingest as I
from parlance.sources import read_table
from tests import plain

SCHEMA = "arrival_seq long, arrived_at timestamp, body string"


def _payload(rid, **over):
    p = {
        "request_id": rid, "conversation_id": "c1", "session_id": "c1", "provider": "mock", "model": "m",
        "status": "success", "latency_ms": 100, "prompt_tokens": 1, "completion_tokens": 2, "total_tokens": 3,
        "input_preview": "in", "output_preview": "out", "error_message": None, "error_type": None,
        "started_at": "2026-03-02T00:00:00+00:00", "finished_at": "2026-03-02T00:00:01+00:00",
        "raw_payload": {"provider": "mock", "usage": {}},
    }
    p.update(over)
    return p


def _lines(spark, bodies):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 0, 0, 0, 500000)
    return spark.createDataFrame([(i + 1, t0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)], SCHEMA)


def _empty_logs(spark):
    return read_table(spark, "/nonexistent-folder", "inference_logs")


def _empty_audit(spark):
    return read_table(spark, "/nonexistent-folder", "ingest_events")


def test_arrival_case(spark):
    no_model = _payload("r2")
    del no_model["model"]
    with_unknown = _payload("r3", latency_ms="12")
    with_unknown["extra"] = {"x": 1}
    bodies = [
        json.dumps(_payload("r1", latency_ms=100)),
        json.dumps(_payload("r1", latency_ms=999)),
        json.dumps(no_model),
        json.dumps(_payload("r2")),
        json.dumps(with_unknown),
        json.dumps(_payload("r4", latency_ms=12.5)),
        json.dumps(_payload("r5", raw_payload=[1, 2])),
        json.dumps(_payload("r6", latency_ms=-1, status="timeout", started_at="soon")),
    ]
    raw = _lines(spark, bodies)
    logs, audit, receipts, rejected = I.ingest_batch(raw, _empty_logs(spark), _empty_audit(spark))
    stored = {r["request_id"]: r for r in logs.collect()}
    assert set(stored) == {"r1", "r2", "r3", "r6"}
    assert stored["r1"]["latency_ms"] == 100 and stored["r3"]["latency_ms"] == 12
    assert stored["r6"]["latency_ms"] == -1 and stored["r6"]["started_at"] == "soon"
    assert {r["request_id"] for r in audit.collect()} == set(stored)
    assert sorted(r["arrival_seq"] for r in receipts.collect()) == [1, 2, 4, 5, 8]
    assert sorted(r["arrival_seq"] for r in rejected.collect()) == [3, 6, 7]
    ids = sorted((r["id"], r["request_id"]) for r in logs.collect())
    assert [rid for _, rid in ids] == ["r1", "r2", "r3", "r6"]
    assert json.loads(stored["r1"]["raw_payload"]) == {"provider": "mock", "usage": {}}


def test_odd_bodies(spark):
    good = _payload("g")
    bodies = [
        "", "null", "[]", "{}", "plain text", json.dumps(good) + "] junk", json.dumps(good) + "} junk", json.dumps(good | {"latency_ms": "12\n"}), json.dumps(good)[:-5], "﻿" + json.dumps(good),
        "  " + json.dumps(good) + "\n", json.dumps(good) + " x", json.dumps(good) + json.dumps(good),
        json.dumps(_payload("t", total_tokens=True)), json.dumps(_payload("n", model=None)),
        json.dumps(_payload("s", input_preview=5)), json.dumps(_payload("f", latency_ms=12.0)),
        json.dumps(_payload("d", latency_ms="+7")), json.dumps(_payload("e", latency_ms="7.0")),
        '{"request_id": "dup", "request_id": "dup2"' + json.dumps(_payload("x"))[len('{"request_id": "x"'):],
    ]
    raw = _lines(spark, bodies)
    got = {r["arrival_seq"]: (r["valid"], r["request_id"]) for r in I.validate_payloads(raw).collect()}
    for i, b in enumerate(bodies):
        assert got[i + 1] == plain.validate(b), b[:60]


def test_validation_matches_plain_rule(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        raw = read_table(spark, root, "telemetry_payloads")
        got = {r["arrival_seq"]: (r["valid"], r["request_id"]) for r in I.validate_payloads(raw).collect()}
        for r in raw.collect():
            assert got[r["arrival_seq"]] == plain.validate(r["body"]), r["body"][:80]


def test_first_valid_arrival_wins_and_rerun_adds_nothing(spark, sf001):
    raw = read_table(spark, sf001, "telemetry_payloads")
    stored = read_table(spark, sf001, "inference_logs")
    audit = read_table(spark, sf001, "ingest_events")
    first = {}
    for r in sorted(raw.collect(), key=lambda r: r["arrival_seq"]):
        ok, rid = plain.validate(r["body"])
        if ok and rid not in first:
            first[rid] = r["arrival_seq"]
    dedup = {r["request_id"]: r["arrival_seq"] for r in I.dedup_requests(I.parse_payloads(raw)).collect()}
    assert dedup == first
    logs, audit_rows, _, _ = I.ingest_batch(raw, stored, audit)
    stored_ids = {r["request_id"] for r in stored.select("request_id").collect()}
    new = logs.collect()
    assert {r["request_id"] for r in new} == set(first) - stored_ids
    max_id = max(r["id"] for r in stored.select("id").collect())
    assert min(r["id"] for r in new) > max_id
    by_seq = sorted(new, key=lambda r: first[r["request_id"]])
    assert [r["id"] for r in by_seq] == sorted(r["id"] for r in new)
    again, again_audit, _, _ = I.ingest_batch(raw, stored.unionByName(logs), audit.unionByName(audit_rows))
    assert again.count() == 0 and again_audit.count() == 0


def test_resend_conflicts(spark):
    bodies = [
        json.dumps(_payload("a", latency_ms=1)),
        json.dumps(_payload("a", latency_ms="1")),
        json.dumps(_payload("b", latency_ms=1)),
        json.dumps(_payload("b", latency_ms=2, status="error")),
        json.dumps(_payload("b", latency_ms=1)),
        *[json.dumps(_payload("c", raw_payload={"n": 0})).replace('{"n": 0}', '{"a-1": "1e2 \\" 1.0", "n": %s}' % n) for n in ("100", "1e2", "100.0")],
        *[json.dumps(_payload("d", raw_payload={"n": 0})).replace('{"n": 0}', '{"n": %s}' % n) for n in ("-0.5", "-5e-1", "12345678900", "1.23456789e10")],
        *[json.dumps(_payload("e", raw_payload={"n": n})) for n in ("1.0", "1")],
    ]
    got = {r["request_id"]: r for r in I.payload_resend_conflicts(I.parse_payloads(_lines(spark, bodies))).collect()}
    assert set(got) == {"b", "d", "e"}
    assert (got["d"]["arrivals"], got["d"]["versions"], got["d"]["changed_fields"]) == (4, 2, ["raw_payload"])
    assert got["b"]["arrivals"] == 3 and got["b"]["versions"] == 2
    assert got["b"]["changed_fields"] == ["latency_ms", "status"]
