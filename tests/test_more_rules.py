import collections
import json

from pyspark.sql import functions as F

from parlance.operators import conversations as C
from parlance.operators import dashboard as D
from parlance.operators import ingest as I
from parlance.operators import providers as P
from parlance.operators import quality as Q
from parlance.operators.inference import append_assistant_messages
from parlance.sources import read_table
from tests import plain


def test_resend_conflicts_match_plain_rule(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        raw = read_table(spark, root, "telemetry_payloads")
        groups = collections.defaultdict(list)
        for r in sorted(raw.collect(), key=lambda r: r["arrival_seq"]):
            ok, rid = plain.validate(r["body"])
            if ok:
                groups[rid].append(plain.parsed_payload(r["body"]))
        expected = {}
        for rid, versions in groups.items():
            keys = {json.dumps(v, sort_keys=True) for v in versions}
            if len(keys) > 1:
                changed = sorted({k for v in versions[1:] for k in plain.PAYLOAD_FIELDS if v[k] != versions[0][k]})
                expected[rid] = (len(versions), len(keys), changed)
        got = {r["request_id"]: (r["arrivals"], r["versions"], r["changed_fields"])
               for r in I.payload_resend_conflicts(I.parse_payloads(raw)).collect()}
        assert got == expected


def _plain_response(route, body):
    obj = plain.json_object_or_none(body)
    if route == "mock" or obj is None:
        return False, None, None
    usage = obj["usage"] if "usage" in obj else {}
    if not isinstance(usage, dict):
        return False, None, None
    if route == "openai":
        choices = obj.get("choices")
        if not isinstance(choices, list) or not choices or not isinstance(choices[0], dict):
            return False, None, None
        message = choices[0].get("message")
        if not isinstance(message, dict) or "content" not in message:
            return False, None, None
        content = message["content"]
        return True, "" if content is None else content, usage
    content = obj.get("content", [])
    if not isinstance(content, list) or any(not isinstance(b, dict) for b in content):
        return False, None, None
    texts = []
    for b in content:
        if b.get("type") == "text":
            t = b.get("text", "")
            if not isinstance(t, str):
                return False, None, None
            texts.append(t)
    return True, "".join(texts), usage


def test_normalised_responses_match_plain_rule(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        responses = read_table(spark, root, "provider_responses")
        got = {r["request_id"]: r for r in P.normalise_archived_responses(responses).collect()}
        seen = {}
        for r in responses.collect():
            seen.setdefault(r["request_id"], r)
        assert set(got) == set(seen)
        for rid, r in seen.items():
            route = plain.route(r["provider"])
            ok, text, usage = _plain_response(route, r["body"])
            g = got[rid]
            assert (g["route"], g["ok"], g["text"]) == (route, ok, text), rid
            for k in ("prompt_tokens", "completion_tokens", "total_tokens"):
                v = usage.get(k) if ok else None
                v = v if isinstance(v, int) and not isinstance(v, bool) else (int(v) if isinstance(v, float) and v.is_integer() else None)
                assert g[k] == v, (rid, k)


def test_conversation_status_changes(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        events = read_table(spark, root, "conversation_events")
        rows = [r.asDict() for r in C.distinct_events(events).collect()]
        created, status, changed_at, changes = set(), {}, {}, collections.Counter()
        for e in sorted(rows, key=lambda r: r["seq"]):
            cid, kind = e["conversation_id"], e["kind"]
            if kind == "create" and cid not in created:
                created.add(cid)
                status[cid], changed_at[cid] = "active", e["ts"]
            elif kind in ("cancel", "resume") and cid in created:
                status[cid] = "cancelled" if kind == "cancel" else "active"
                changed_at[cid] = e["ts"]
                changes[cid] += 1
        got = {r["conversation_id"]: r for r in C.conversation_status(events).collect()}
        for cid in {r["conversation_id"] for r in rows}:
            g = got[cid]
            if cid in created:
                assert (g["status"], g["changed_at"], g["changes"]) == (status[cid], changed_at[cid], changes[cid])
            else:
                assert (g["status"], g["changed_at"], g["changes"]) == ("not_found", None, 0)


def test_ingest_lag_aggregates(spark, sf001):
    from tests.test_dashboard import _parse_iso_plain

    logs = read_table(spark, sf001, "inference_logs")
    per = collections.defaultdict(list)
    for r in logs.select("created_at", "finished_at").collect():
        per[r["created_at"].strftime("%Y-%m-%d %H")].append((r["created_at"], _parse_iso_plain(r["finished_at"])))
    got = {r["hour_bucket"]: r for r in D.ingest_lag_by_hour(logs).collect()}
    assert set(got) == set(per)
    for hour, items in per.items():
        lags = [(c - f).total_seconds() for c, f in items if f is not None]
        g = got[hour]
        assert g["logs"] == len(items) and g["unparseable"] == len(items) - len(lags)
        assert g["late_logs"] == sum(1 for x in lags if x > 3600)
        if lags:
            assert abs(g["mean_lag_seconds"] - sum(lags) / len(lags)) < 1e-6 and abs(g["max_lag_seconds"] - max(lags)) < 1e-6
        else:
            assert g["mean_lag_seconds"] is None


def test_assistant_turn_values(spark, sf001):
    calls = read_table(spark, sf001, "model_calls")
    got = {r["request_id"]: r for r in append_assistant_messages(calls, read_table(spark, sf001, "chat_messages")).collect()}
    for c in calls.collect():
        if c["status"] != "success":
            assert c["request_id"] not in got
            continue
        g = got[c["request_id"]]
        usage = plain.json_object_or_none(c["usage"])
        assert json.loads(g["metadata_json"]) == {"request_id": c["request_id"], "usage": usage if usage is not None else {}}
        total = usage.get("total_tokens") if usage else None
        assert g["token_count"] == (total if isinstance(total, int) and not isinstance(total, bool) else None)
        assert g["content"] == (c["output_text"] or "") and g["role"] == "assistant"


def test_constraint_counts(spark, odd_dir):
    tables = {n: read_table(spark, odd_dir, n) for n in Q.DECLARED_CONSTRAINTS}
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in Q.check_stored_tables(tables).collect()}
    for name, (not_null, unique) in Q.DECLARED_CONSTRAINTS.items():
        rows = tables[name].collect()
        for c in not_null:
            assert got[(name, c, "not_null")] == sum(1 for r in rows if r[c] is None)
        for c in unique:
            counts = collections.Counter(r[c] for r in rows if r[c] is not None)
            assert got[(name, c, "unique")] == sum(n for n in counts.values() if n > 1)


def test_provider_spellings(spark, sf001):
    tables = {n: read_table(spark, sf001, n).select("provider") for n in ("chat_threads", "inference_logs", "model_calls")}
    got = {(r["table_name"], r["provider"]): r for r in P.provider_spelling_report(tables).collect()}
    for name, df in tables.items():
        counts = collections.Counter(r["provider"] for r in df.collect())
        for provider, n in counts.items():
            g = got[(name, provider)]
            assert (g["rows"], g["route"], g["canonical"]) == (n, plain.route(provider), provider == plain.route(provider))


def test_dedup_fields_and_reject_reasons(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        raw = read_table(spark, root, "telemetry_payloads")
        first, arrivals = {}, collections.Counter()
        for r in sorted(raw.collect(), key=lambda r: r["arrival_seq"]):
            ok, rid = plain.validate(r["body"])
            if ok:
                arrivals[rid] += 1
                first.setdefault(rid, (r["arrival_seq"], plain.parsed_payload(r["body"])))
        got = {r["request_id"]: r for r in I.dedup_requests(I.parse_payloads(raw)).collect()}
        assert set(got) == set(first)
        for rid, (seq, p) in first.items():
            g = got[rid]
            assert (g["arrival_seq"], g["arrivals"], g["latency_ms"], g["status"]) == (seq, arrivals[rid], p["latency_ms"], p["status"])
        for r in I.validate_payloads(raw).collect():
            assert (r["reject_reason"] is None) == r["valid"] and (r["valid"] or r["reject_reason"])
