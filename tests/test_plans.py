import json
import os

import pytest
from pyspark.sql import functions as F

from parlance.operators import ingest as I
from parlance.plans import ingest as ingest_plan
from parlance.plans import outputs
from parlance.plans.store import write_new
from parlance.sources import read_table
from parlance.sources.lines import read_payload_lines
from tests import plain


def _store(spark, root, tmp_path, tables):
    store = str(tmp_path / "store")
    for t in tables:
        write_new(read_table(spark, root, t), store, t)
    return store


def test_ingest_job_is_idempotent(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path, ["inference_logs", "ingest_events"])
    before = read_table(spark, store, "inference_logs").count()
    receipts = ingest_plan.ingest_telemetry(spark, sf001, store).count()
    raw = read_table(spark, sf001, "telemetry_payloads")
    valid = sum(1 for r in raw.collect() if plain.validate(r["body"])[0])
    assert receipts == valid
    logs = read_table(spark, store, "inference_logs")
    audit = read_table(spark, store, "ingest_events")
    added = logs.count() - before
    expected = I.new_logs(I.parse_payloads(raw), read_table(spark, sf001, "inference_logs")).count()
    assert added == expected
    new_ids = logs.join(read_table(spark, sf001, "inference_logs").select("request_id"), "request_id", "left_anti")
    assert audit.join(new_ids.select("request_id"), "request_id", "left_semi").count() == added
    assert ingest_plan.quarantined(spark, store).count() == raw.count() - valid
    ingest_plan.ingest_telemetry(spark, sf001, store)
    assert read_table(spark, store, "inference_logs").count() == before + added
    assert logs.select("request_id").distinct().count() == logs.count()


def test_a_stopped_ingest_shows_nothing_and_is_made_good(spark, sf001, tmp_path, monkeypatch):
    store = _store(spark, sf001, tmp_path, ["inference_logs", "ingest_events"])
    tables = ("inference_logs", "ingest_events", ingest_plan.QUARANTINE)
    before = [read_table(spark, store, t).count() for t in tables]
    add = ingest_plan.Run.add
    for stop in ("ingest_events", ingest_plan.QUARANTINE):
        def stopped(run, df, name):
            if name == stop:
                raise KeyboardInterrupt
            add(run, df, name)

        monkeypatch.setattr(ingest_plan.Run, "add", stopped)
        with pytest.raises(KeyboardInterrupt):
            ingest_plan.ingest_telemetry(spark, sf001, store)
        assert [read_table(spark, store, t).count() for t in tables] == before
    monkeypatch.setattr(ingest_plan.Run, "add", add)
    for _ in range(2):
        ingest_plan.ingest_telemetry(spark, sf001, store)
        logs, audit, rejected = [read_table(spark, store, t).count() - n for t, n in zip(tables, before)]
        assert logs == audit > 0 and rejected == sum(
            not plain.validate(r["body"])[0] for r in read_table(spark, sf001, "telemetry_payloads").collect())


def test_request_and_response_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    outputs.write_request_tables(spark, sf001, out)
    openai = outputs.request_table(spark, out, "openai")
    assert openai.count() > 0 and all(json.loads(r["body"])["temperature"] == 0.4 for r in openai.collect())
    routes = {r["route"] for r in spark.read.parquet(os.path.join(out, "provider_requests")).select("route").distinct().collect()}
    assert routes <= {"openai", "anthropic"}
    outputs.write_normalised_responses(spark, sf001, out)
    errors = spark.read.parquet(os.path.join(out, "response_errors"))
    assert errors.filter(F.col("ok")).count() == 0
    total = spark.read.parquet(os.path.join(out, "normalised_responses")).count()
    assert total == read_table(spark, sf001, "provider_responses").select("request_id").distinct().count()


def test_emitted_lines_rerun_and_ingest(spark, sf001, tmp_path):
    folder = str(tmp_path / "lines")
    outputs.emit_call_telemetry(spark, sf001, folder)
    # A rerun adds no line for a call already written.
    outputs.emit_call_telemetry(spark, sf001, folder)
    lines = spark.read.text(folder)
    calls = read_table(spark, sf001, "model_calls").count()
    assert lines.count() == calls
    raw = lines.select(F.monotonically_increasing_id().alias("arrival_seq"), F.current_timestamp().alias("arrived_at"), F.col("value").alias("body"))
    store = str(tmp_path / "store")
    ingest_plan.ingest_lines(spark, raw, store)
    assert read_table(spark, store, "inference_logs").count() == calls


def test_apply_events_writes_new_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    outputs.apply_events(spark, sf001, out)
    threads = read_table(spark, out, "chat_threads")
    messages = read_table(spark, out, "chat_messages")
    assert threads.select("id").distinct().count() == threads.count()
    assert messages.select("id").distinct().count() == messages.count()
    assert messages.count() >= read_table(spark, sf001, "chat_messages").count()
    outputs.refresh_summaries(spark, sf001, str(tmp_path / "refreshed"))
    assert read_table(spark, str(tmp_path / "refreshed"), "chat_threads").count() == read_table(spark, sf001, "chat_threads").count()


def test_payload_lines_keep_file_and_line_order(spark, tmp_path):
    import time

    from parlance.sources.lines import read_payload_lines

    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "b.jsonl").write_text('{"n": 1}\n{"n": 2}\n\n')
    time.sleep(1.1)
    (folder / "a.jsonl").write_text('{"n": 3}\n  \n{"n": 4}')
    rows = read_payload_lines(spark, str(folder)).orderBy("arrival_seq").collect()
    assert [json.loads(r["body"])["n"] for r in rows] == [1, 2, 3, 4]
    assert len({r["arrival_seq"] for r in rows}) == 4


def test_event_appends_are_rerun_safe(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path, ["chat_threads", "chat_messages"])
    before = read_table(spark, store, "chat_threads").count()
    outputs.append_created_conversations(spark, sf001, store)
    after = read_table(spark, store, "chat_threads").count()
    outputs.append_created_conversations(spark, sf001, store)
    assert read_table(spark, store, "chat_threads").count() == after >= before
    n_messages = read_table(spark, store, "chat_messages").count()
    outputs.append_event_turns(spark, sf001, store)
    messages = read_table(spark, store, "chat_messages")
    assert messages.count() > n_messages
    assert messages.select("id").distinct().count() == messages.count()
    outputs.append_event_turns(spark, sf001, store)
    assert read_table(spark, store, "chat_messages").count() == messages.count()
    calls = read_table(spark, sf001, "model_calls")
    outputs.append_replies(spark, calls, store)
    stored = read_table(spark, store, "chat_messages").count()
    outputs.append_replies(spark, calls, store)
    assert read_table(spark, store, "chat_messages").count() == stored


def test_payload_files_are_read_in_splits(spark, tmp_path):
    (tmp_path / "big.jsonl").write_text("".join(f'{{"n": {i}}}\n' for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = read_payload_lines(spark, str(tmp_path / "big.jsonl")).orderBy("arrival_seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [json.loads(r["body"])["n"] for r in rows] == list(range(3000))
    assert len({r["arrival_seq"] for r in rows}) == 3000
