import json

from pyspark.sql import functions as F

from parlance.operators import quality as Q
from parlance.operators import repair as R
from parlance.plans import repair as plan
from parlance.plans.ingest import FILE_QUARANTINE, ingest_payload_files
from parlance.plans.store import write_new
from parlance.sources import read_table
from parlance.sources.tables import removed_name, run_path
from tests.test_service import _at, _rows


def _store(spark, root, tmp_path, *tables):
    store = str(tmp_path / "store")
    for t in tables:
        write_new(read_table(spark, root, t), store, t)
    return store


def test_recovered_logs_leave_nothing_lost(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path, "inference_logs", "ingest_events")
    calls, before = read_table(spark, sf001, "model_calls"), read_table(spark, store, "inference_logs")
    top, count, audited = before.agg(F.max("id")).first()[0], before.count(), read_table(spark, store, "ingest_events").count()
    plan.recover_logs(spark, calls, store)
    logs = read_table(spark, store, "inference_logs")
    added = logs.filter(F.col("id") > top).join(calls.select("request_id", F.col("finished_at").alias("done")), "request_id").orderBy("id").collect()
    assert len(added) == logs.count() - count > 0
    assert [r["request_id"] for r in added] == [r["request_id"] for r in sorted(added, key=lambda r: (r["done"], r["request_id"]))]
    assert Q.telemetry_loss_report(calls, logs).agg(F.sum("lost")).first()[0] == 0
    plan.recover_logs(spark, calls, store)
    assert read_table(spark, store, "inference_logs").count() == count + len(added)
    assert read_table(spark, store, "ingest_events").count() <= audited + len(added)


def test_token_counts_are_filled_not_changed(spark, tmp_path):
    def usage(**counts):
        return json.dumps({"usage": counts})

    logs = _rows(spark, "inference_logs", [
        {"id": 1, "prompt_tokens": 9, "raw_payload": usage(prompt_tokens=1, output_tokens=2), "created_at": _at(0)},
        {"id": 2, "raw_payload": usage(input_tokens=3.0, output_tokens="4", total_tokens=8), "created_at": _at(0)},
        {"id": 3, "prompt_tokens": 1, "completion_tokens": 1, "total_tokens": 5, "raw_payload": usage(total_tokens=7), "created_at": _at(0)},
        {"id": 4, "raw_payload": "[]", "created_at": _at(0)}, {"id": 5, "created_at": _at(0)},
    ])
    filled = R.backfill_token_counts(logs).select("id", "prompt_tokens", "completion_tokens", "total_tokens")
    assert sorted(map(tuple, filled.collect())) == [(1, 9, 2, 11), (2, 3, None, 8)]
    write_new(logs, str(tmp_path / "old"), "inference_logs")
    plan.fill_token_counts(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    stored = read_table(spark, str(tmp_path / "new"), "inference_logs")
    assert stored.count() == 5 and R.backfill_token_counts(stored).count() == 0


def test_missing_conversations_come_back_once(spark, sf001, tmp_path):
    # Chat turns made up for the test.
    messages = _rows(spark, "chat_messages", [
        {"id": 1, "conversation_id": "lost", "role": "user", "content": "hi", "created_at": _at(1)},
        {"id": 2, "conversation_id": "lost", "role": "assistant", "content": "yes", "provider": "openai", "created_at": _at(2)},
        {"id": 3, "conversation_id": "lost", "role": "system", "content": "note", "created_at": _at(3)},
        {"id": 4, "conversation_id": "quiet", "role": "system", "content": "note", "created_at": _at(4)},
        {"id": 5, "conversation_id": None, "role": "user", "content": "hi", "created_at": _at(5)}])
    assert sorted(map(tuple, R.restore_missing_conversations(messages, _rows(spark, "chat_threads", [])).collect())) == [
        ("lost", "New conversation", "openai", "mock-chat", "active", "User topics: ['hi'] | Assistant replies: ['yes']", _at(1), _at(3), _at(1)),
        ("quiet", "New conversation", "mock", "mock-chat", "active", "", _at(4), _at(4), None)]
    store = _store(spark, sf001, tmp_path, "chat_messages", "chat_threads")
    plan.restore_conversations(spark, store)
    tables = read_table(spark, store, "chat_messages"), read_table(spark, store, "chat_threads")
    assert Q.orphan_records({"chat_messages": tables[0]}, tables[1]).count() == 0
    assert R.restore_missing_conversations(*tables).count() == 0


def test_redacted_store_holds_nothing_to_redact(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    tables = {name: read_table(spark, sf001, name) for name in R.FREE_TEXT}
    changed = R.redact_chat_store(tables)
    assert changed.select("table_name", "row_id", "column_name").distinct().count() == changed.count() > 0
    plan.redact_store(spark, sf001, out)
    clean = {name: read_table(spark, out, name) for name in R.FREE_TEXT}
    for name, columns in R.FREE_TEXT.items():
        kept = [c for c in tables[name].columns if c not in columns]
        assert clean[name].select(kept).exceptAll(tables[name].select(kept)).count() == 0
        for column in columns:
            new = changed.filter((F.col("table_name") == name) & (F.col("column_name") == column)).select(F.col("row_id").alias("id"), "new_value")
            wrong = clean[name].join(new, clean[name]["id"].cast("string") == new["id"]).filter(F.col(column) != F.col("new_value"))
            assert wrong.count() == 0


def test_overlapping_calls_are_stored_question_then_reply(spark, tmp_path):
    # Calls made up for the test: the second starts before the first ends.
    calls = _rows(spark, "model_calls", [
        {"request_id": "b", "conversation_id": "c", "status": "success", "started_at": _at(2), "finished_at": _at(3), "input_text": "q2", "output_text": "a2"},
        {"request_id": "a", "conversation_id": "c", "status": "success", "started_at": _at(1), "finished_at": _at(9), "input_text": "q1", "output_text": "a1"},
        {"request_id": "x", "conversation_id": "c", "status": "error", "started_at": _at(4), "finished_at": _at(5), "input_text": "q3", "output_text": ""}])
    store = str(tmp_path / "store")
    write_new(_rows(spark, "chat_messages", [{"id": 7, "content": "old", "metadata_json": "{}"}]), store, "chat_messages")
    for _ in range(2):
        plan.append_call_turns(spark, calls, store)
        stored = read_table(spark, store, "chat_messages").orderBy("id").collect()
        assert [r["content"] for r in stored] == ["old", "q1", "a1", "q2", "a2", "q3"]


def test_payload_files_account_for_every_line(spark, tmp_path):
    def line(request_id):
        text = {k: "x" for k in ("conversation_id", "session_id", "provider", "model", "status", "started_at", "finished_at")}
        return json.dumps({"request_id": request_id, "latency_ms": 1, "raw_payload": {}, **text})

    folder, store = tmp_path / "files", str(tmp_path / "store")
    folder.mkdir()
    # A byte-order mark makes the first line invalid although the rest of it is fine.
    (folder / "b.jsonl").write_text("\ufeff" + line("r1") + "\n\n" + line("r1") + "\n")
    (folder / "a.jsonl").write_text(line("r2") + "\n" + line("r2") + "\r\n{cut")
    rejected = [("a.jsonl", 3, "rejected"), ("b.jsonl", 1, "rejected"), ("b.jsonl", 2, "rejected")]
    for fresh in ("stored", "duplicate"):
        rows = ingest_payload_files(spark, str(folder), store).select("file", "line_number", "outcome").collect()
        assert sorted(map(tuple, rows)) == sorted(rejected + [("a.jsonl", 1, fresh), ("a.jsonl", 2, "duplicate"), ("b.jsonl", 3, fresh)])
    assert read_table(spark, store, "inference_logs").count() == read_table(spark, store, "ingest_events").count() == 2
    assert read_table(spark, store, FILE_QUARANTINE).count() == 3


def test_audit_repair_leaves_one_row_per_log(spark, odd_dir, tmp_path):
    logs, audit = (read_table(spark, odd_dir, name) for name in ("inference_logs", "ingest_events"))
    first, ids = {}, {}
    for r in logs.orderBy("id").collect():
        first.setdefault(r["request_id"], r["created_at"])
    for r in audit.orderBy("id").collect():
        ids.setdefault(r["request_id"], []).append(r)
    want = {(i, None, "add", at) for i, at in first.items() if i is not None and i not in ids}
    want |= {(i, r["id"], "remove", r["created_at"]) for i, rows in ids.items() for r in rows[i in first and i is not None:]}
    assert set(map(tuple, R.repair_ingest_audit(logs, audit).collect())) == want and want

    store = _store(spark, odd_dir, tmp_path, "inference_logs", "ingest_events")
    plan.repair_audit(spark, store)
    after = read_table(spark, store, "ingest_events")
    assert sorted(r["request_id"] for r in after.collect()) == sorted(i for i in first if i is not None)
    assert after.select("id").distinct().count() == after.count()
    assert R.repair_ingest_audit(logs, after).count() == 0
    assert spark.read.parquet(run_path(store, removed_name("ingest_events"))).count() == sum(w[2] == "remove" for w in want)


def test_replies_are_recovered_from_the_archive_once(spark, sf001, tmp_path):
    def body(text, **usage):
        return json.dumps({"choices": [{"message": {"content": text}}]} | ({"usage": usage} if usage else {}))

    calls = _rows(spark, "model_calls", [
        {"request_id": i, "conversation_id": "c", "provider": "openai", "model": "m", "status": s, "latency_ms": 5}
        for i, s in [("lost", "error"), ("fine", "success"), ("stored", "error"), ("empty", "timeout"), ("broken", "error"), ("never", "error")]])
    archive = _rows(spark, "provider_responses", [
        {"request_id": i, "provider": "OpenAI", "received_at": _at(n), "body": b} for n, (i, b) in enumerate([
            ("empty", body(None)), ("lost", body("Hello", total_tokens=7, other=[{"a": 1}])), ("lost", body("Hello", total_tokens=7, other=[{"a": 1}])),
            ("fine", body("x")), ("stored", body("x")), ("broken", "{")])])
    messages = _rows(spark, "chat_messages", [
        {"id": 9, "role": "assistant", "metadata_json": '{"request_id":"stored"}'}, {"id": 4, "role": "user", "metadata_json": '{"request_id":"lost"}'}])
    got = R.recover_archived_replies(calls, archive, messages).orderBy("id").collect()
    assert [(r["request_id"], r["id"], r["content"], r["token_count"], r["role"]) for r in got] == [
        ("empty", 10, "", None, "assistant"), ("lost", 11, "Hello", 7, "assistant")]
    assert [json.loads(r["metadata_json"])["usage"] for r in got] == [{}, {"total_tokens": 7, "other": [{"a": 1}]}]

    store = _store(spark, sf001, tmp_path, "chat_messages")
    before = read_table(spark, store, "chat_messages").count()
    for _ in range(2):
        plan.append_archived_replies(spark, sf001, store)
        assert read_table(spark, store, "chat_messages").count() - before == R.recover_archived_replies(
            *(read_table(spark, sf001, t) for t in ("model_calls", "provider_responses", "chat_messages"))).count() > 0
