import json

import pytest
from pyspark.sql import functions as F

from parlance.operators import ingest as I
from parlance.plans import ingest as plan
from parlance.sources import read_table
from tests import plain
from tests.test_ingest import _empty_logs, _lines, _payload
from tests.test_repair import _store

VALUES = ["conversation_id", "provider", "model", "status", "latency_ms", "prompt_tokens", "completion_tokens", "total_tokens"]


def _repaired(body):
    """The line's object after repair, or None when it is no JSON object with a raw payload."""
    line = plain.json_object_or_none(body)
    raw = (line or {}).get("raw_payload")
    if not isinstance(raw, dict):
        return None
    for name in ("provider", "model", "status"):
        if not isinstance(line.get(name), str):
            line[name] = raw.get(name)
    if plain.lenient_int(line.get("latency_ms")) is None:
        line["latency_ms"] = raw.get("latency_ms")
    usage = raw["usage"] if isinstance(raw.get("usage"), dict) else {}
    for name in ("prompt_tokens", "completion_tokens", "total_tokens"):
        if line.get(name) is not None and plain.lenient_int(line[name]) is None:
            line[name] = usage.get(name) if plain.lenient_int(usage.get(name)) is not None else None
    return line


def _expected(lines, stored):
    valid = {rid for ok, rid in (plain.validate(r["body"]) for r in lines) if ok}
    saved = {}
    for r in sorted(lines, key=lambda r: r["arrival_seq"]):
        line = None if plain.validate(r["body"])[0] else _repaired(r["body"])
        if line and plain.validate(json.dumps(line))[0] and line["request_id"] not in valid | stored | set(saved):
            values = plain.parsed_payload(json.dumps(line))
            saved[line["request_id"]] = (r["arrival_seq"], *[values[c] for c in VALUES])
    return saved


def _got(rows):
    return {r["request_id"]: (r["arrival_seq"], *[r[c] for c in VALUES]) for r in rows.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_matches_the_plain_rule(spark, data_dir, folder):
    lines, logs = (read_table(spark, f"{data_dir}/{folder}", t) for t in ("telemetry_payloads", "inference_logs"))
    expected = _expected(lines.collect(), {r[0] for r in logs.select("request_id").collect()})
    assert expected and _got(I.reingest_dead_letters(I.parse_payloads(lines), logs)) == expected


def test_values_come_from_the_raw_payload_only_where_needed(spark):
    # Telemetry made up for the test.
    raw = {"provider": "openai", "model": "m2", "status": "ok", "latency_ms": "8", "usage": {"prompt_tokens": 5, "total_tokens": "x"}}
    bodies = [json.dumps(b) for b in [
        _payload("a", provider=None, model="kept", latency_ms=[], prompt_tokens={}, completion_tokens=1.5, total_tokens="y", raw_payload=raw),
        _payload("a", provider=7, raw_payload=raw),
        _payload("b", status=None, raw_payload={"status": 3}),
        _payload("c", model=None, raw_payload=raw), _payload("c"),
        _payload("d", latency_ms=None, raw_payload={"latency_ms": 2.5}),
        _payload("e", session_id=None, model=None, raw_payload=raw),
        _payload("f", total_tokens="z", raw_payload={"usage": [1]}), _payload(None, model=None, raw_payload=raw),
    ]] + ["", "[1]", '{"raw_payload": {}}']
    lines = _lines(spark, bodies)
    got = _got(I.reingest_dead_letters(I.parse_payloads(lines), _empty_logs(spark)))
    assert got == _expected(lines.collect(), set())
    assert set(got) == {"a", "f"} and got["a"] == (1, "c1", "openai", "kept", "success", 8, 5, None, None)


def test_repaired_calls_are_stored_once_with_an_audit_row(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path, "inference_logs", "ingest_events")
    lines = read_table(spark, sf001, "telemetry_payloads")
    saved = _got(I.reingest_dead_letters(I.parse_payloads(lines), read_table(spark, store, "inference_logs")))

    def counts():
        ids = list(saved)
        return [read_table(spark, store, t).filter(F.col("request_id").isin(ids)).count() for t in ("inference_logs", "ingest_events")] + [
            read_table(spark, store, plan.QUARANTINE).count()]

    for _ in range(2):
        plan.reingest_dead_letters(spark, lines, store)
        logs, audit, quarantined = counts()
        assert logs == audit == len(saved) and quarantined > 0
    assert quarantined == sum(not plain.validate(json.dumps(_repaired(r["body"])))[0] for r in lines.collect() if not plain.validate(r["body"])[0])
    assert I.reingest_dead_letters(I.parse_payloads(lines), read_table(spark, store, "inference_logs")).count() == 0
