import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from parlance.functions.redaction import REDACTION_RULES
from parlance.operators import subjects as S
from parlance.plans import subjects as plan
from parlance.sources import read_table
from tests import plain
from tests.test_service import _at, _rows


def _redacted(text):
    for _, pattern, replacement in REDACTION_RULES:
        text = re.sub(pattern, replacement, text) if text is not None else None
    return text


def _details(text):
    found = set()
    for name, pattern, replacement in REDACTION_RULES[:3]:
        for piece in re.findall(pattern, text or ""):
            digits = "".join(str(unicodedata.decimal(c)) for c in piece if c.isdecimal())
            found.add((name, piece.lower() if name == "email" else digits))
        text = re.sub(pattern, replacement, text or "")
    return found


def _people(messages):
    """{conversation: (smallest conversation of its group, details)} by merging sets."""
    details = {}
    for m in messages:
        details.setdefault(m["conversation_id"], set()).update(_details(m["content"]))
    details = {c: d for c, d in details.items() if d}
    groups = []
    for c, d in details.items():
        same = [g for g in groups if g[1] & d]
        groups = [g for g in groups if not g[1] & d] + [({c}.union(*[g[0] for g in same]), d.union(*[g[1] for g in same]))]
    return {c: (min(members), len(details[c])) for members, _ in groups for c in members}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_match_merged_sets(spark, data_dir, folder):
    messages = read_table(spark, f"{data_dir}/{folder}", "chat_messages")
    got = {r[0]: (r[1], r[2]) for r in S.conversations_by_person(messages).collect()}
    assert got and got == _people(messages.collect())


def test_people_are_linked_through_chains(spark):
    # Contact details made up for the test; the last number is in Arabic-Indic digits.
    texts = {
        "e": "write to Ann@Example.com", "d": "ann@example.com or 555-123-4567", "c": "(555) 123 4567, then b0@x.org",
        "b": "B0@X.ORG", "a": "call ٥٥٥-١٢٣-٤٥٦٧", "z": "ssn 123-45-6789", "y": "phone 123456789", "x": "nobody", "w": None,
    }
    messages = _rows(spark, "chat_messages", [{"id": i, "conversation_id": c, "content": t} for i, (c, t) in enumerate([*texts.items()] * 2)])
    got = {r[0]: (r[1], r[2]) for r in S.conversations_by_person(messages).collect()}
    assert got == _people(messages.collect())
    assert {c for c, (person, _) in got.items() if person == "a"} == set("abcde")
    assert S.conversations_by_person(messages.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports_hold_every_turn_and_read_back(spark, data_dir, folder, tmp_path):
    root = f"{data_dir}/{folder}"
    threads, messages = read_table(spark, root, "chat_threads"), read_table(spark, root, "chat_messages")
    expected = {c: [(m["role"], _redacted(m["content"]), m["created_at"], m["provider"], m["model"]) for m in rows]
                for c, rows in plain.by_conversation(messages.collect()).items()}
    rows = S.export_conversations(threads, messages).collect()
    stored = {r["id"]: r for r in threads.collect()}
    assert len(rows) == len({*stored, *expected})
    for r in rows:
        thread = stored.get(r["conversation_id"])
        assert [tuple(m) for m in r["messages"]] == expected.get(r["conversation_id"], [])
        assert tuple(r)[1:-1] == ((_redacted(thread["title"]), *tuple(thread)[2:5], _redacted(thread["summary"]), *tuple(thread)[6:]) if thread else (None,) * 8)
    folder = str(tmp_path / "export")
    plan.write_export(spark, root, folder)
    assert spark.read.text(folder).count() == len(rows)
    assert sorted(map(tuple, plan.read_export(spark, folder).collect()), key=str) == sorted(map(tuple, rows), key=str)


def _belongs(tables, gone):
    """{table: first-column values of the rows that belong to the conversations ``gone``}."""
    requests = {t: {r["request_id"] for r in tables[t] if r["conversation_id"] in gone} - {None} for t in ("inference_logs", "model_calls")}
    out = {t: {r[0] for r in tables[t] if r[column] in gone} for t, column in S.OWN_COLUMN.items()}
    out |= {t: {r[0] for r in tables[t] if r["request_id"] in requests[source]} for t, source in S.BY_REQUEST.items()}

    def named(body):
        value = (plain.json_object_or_none(body) or {}).get("conversation_id")
        return value if isinstance(value, str) else None

    out[S.IN_BODY] = {r[0] for r in tables[S.IN_BODY] if named(r["body"]) in gone}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_takes_all_of_a_conversation_and_nothing_else(spark, data_dir, folder, tmp_path):
    root, out = f"{data_dir}/{folder}", str(tmp_path / "kept")
    frames = {t: read_table(spark, root, t) for t in S.HOLDS_CONVERSATIONS}
    tables = {t: rows.collect() for t, rows in frames.items()}
    expected = _belongs(tables, {r["id"] for r in tables["chat_threads"] if r["status"] == "cancelled"})
    got = S.rows_to_erase(frames).collect()
    assert sorted(map(tuple, got)) == sorted((t, str(i)) for t, ids in expected.items() for i in ids)
    plan.erase_cancelled(spark, root, out)
    left = {t: read_table(spark, out, t) for t in S.HOLDS_CONVERSATIONS}
    for t, rows in tables.items():
        assert sorted(map(str, left[t].collect())) == sorted(str(r) for r in rows if r[0] not in expected[t]), t
    assert S.rows_to_erase(left).count() == 0


def test_erasure_compares_ids_exactly(spark):
    # Stored rows made up for the test.
    frames = {t: _rows(spark, t, []) for t in S.HOLDS_CONVERSATIONS}
    frames["chat_threads"] = _rows(spark, "chat_threads", [{"id": "c1", "status": "cancelled"}, {"id": "c2", "status": "Cancelled"}])
    frames["telemetry_payloads"] = _rows(spark, "telemetry_payloads", [
        {"arrival_seq": i, "arrived_at": _at(0), "body": b} for i, b in enumerate([
            '{"conversation_id": "c1"}', '{"conversation_id": "C1"}', '{"conversation_id": "c2", "conversation_id": "c1"}',
            '{"conversation_id": "c1", "conversation_id": null}', '["c1"]', None])])
    frames["ingest_events"] = _rows(spark, "ingest_events", [{"id": 1, "request_id": None}])
    frames["inference_logs"] = _rows(spark, "inference_logs", [{"id": 1, "conversation_id": "c1"}, {"id": 2, "session_id": "c1"}])
    got = S.rows_to_erase(frames).orderBy(F.col("table_name"), F.col("row_id")).collect()
    assert [tuple(r) for r in got] == [("chat_threads", "c1"), ("inference_logs", "1"), ("telemetry_payloads", "0"), ("telemetry_payloads", "2")]
