import os

import pytest
from pyspark.sql import functions as F

from parlance.operators import dashboard as D
from parlance.operators import ingest as I
from parlance.sources import read_table
from parlance.sources.tables import read_stream
from parlance.streaming import conversations as CS
from parlance.streaming import dashboard as DS
from parlance.streaming import hours as HS
from parlance.streaming import ingest as IS
from tests import plain


def _split(df, order, parts, folder, name):
    """Write ``df`` as ``parts`` files, in ``order``, one ordered range per file."""
    rows = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p}")
        rows.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, tmp_path, table, df, order, parts):
    """Stage the split files; the stream table folder starts empty."""
    staged = _split(df, order, parts, str(tmp_path / "staged"), table)
    root = tmp_path / "root"
    target = root / f"{table}.parquet"
    target.mkdir(parents=True)
    return str(root), str(target), staged


def _arrive(staged_path, target, index):
    files = [f for f in os.listdir(staged_path) if f.endswith(".parquet")]
    for f in files:
        os.link(os.path.join(staged_path, f), os.path.join(target, f"{index}-{f}"))


def test_stream_ingest_equals_batch(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "telemetry_payloads")
    logs = read_table(spark, sf001, "inference_logs")
    audit = read_table(spark, sf001, "ingest_events")
    root, target, staged = _stage(spark, tmp_path, "telemetry_payloads", raw, "arrival_seq", 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in (0, 1):
        _arrive(staged[i], target, i)
    IS.start_stream_ingest(spark, read_stream(spark, root, "telemetry_payloads", 1), out, ckpt, logs, audit).awaitTermination()
    for i in (2, 3):
        _arrive(staged[i], target, i)
    # Restart from the same checkpoint: only the new files are read.
    IS.start_stream_ingest(spark, read_stream(spark, root, "telemetry_payloads", 1), out, ckpt, logs, audit).awaitTermination()
    streamed = sorted(tuple(r) for r in IS.stored_output(spark, out, "logs").collect())
    batch_logs, batch_audit, _, _ = I.ingest_batch(raw, logs, audit)
    expected = sorted(tuple(r) for r in batch_logs.collect())
    assert len(streamed) == len(expected)
    diff = [(a, b) for a, b in zip(streamed, expected) if a != b]
    assert not diff, [[(i, x, y) for i, (x, y) in enumerate(zip(a, b)) if x != y] for a, b in diff[:3]]
    streamed_audit = IS.stored_output(spark, out, "audit")
    assert {r["request_id"] for r in streamed_audit.collect()} == {r[1] for r in streamed}
    assert sorted(tuple(r) for r in streamed_audit.collect()) == sorted(tuple(r) for r in batch_audit.collect())


def test_stream_dashboard_equals_batch(spark, sf001, tmp_path):
    logs = read_table(spark, sf001, "inference_logs")
    root, target, staged = _stage(spark, tmp_path, "inference_logs", logs, "id", 3)
    cells, ckpt = str(tmp_path / "cells"), str(tmp_path / "ckpt")
    _arrive(staged[0], target, 0)
    DS.start_stream_dashboard(read_stream(spark, root, "inference_logs", 1), cells, ckpt).awaitTermination()
    _arrive(staged[1], target, 1)
    _arrive(staged[2], target, 2)
    DS.start_stream_dashboard(read_stream(spark, root, "inference_logs", 1), cells, ckpt).awaitTermination()
    got = {(r["section"], r["group_key"]): r for r in DS.sections(DS.latest_cells(spark, cells)).collect()}
    totals = D.dashboard_totals(logs).first()
    t = got[("totals", None)]
    assert (t["count"], t["successes"], t["errors"], t["total_tokens"]) == (
        totals["total_logs"], totals["successes"], totals["errors"], totals["total_tokens"])
    assert abs(t["avg_latency"] - totals["avg_latency"]) < 1e-9
    for r in D.provider_mix(logs).collect():
        assert got[("provider", r["provider"])]["count"] == r["count"]
    for r in D.hourly_throughput(logs).collect():
        assert got[("hour", r["hour_bucket"])]["count"] == r["count"]


@pytest.mark.parametrize("order", ["seq", "hash(seq)"])
def test_stream_conversations_equals_fold(spark, sf001, tmp_path, order):
    """In order and thoroughly shuffled, with copies of old events at the end."""
    events = read_table(spark, sf001, "conversation_events")
    root, target, staged = _stage(spark, tmp_path, "conversation_events", events, F.expr(order), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _arrive(staged[0], target, 0)
    CS.start_stream_conversations(read_stream(spark, root, "conversation_events", 1), out, ckpt).awaitTermination()
    _arrive(staged[1], target, 1)
    _arrive(staged[2], target, 2)
    copies = str(tmp_path / "copies")
    events.orderBy("seq").limit(30).coalesce(1).write.parquet(copies)
    _arrive(copies, target, 3)
    CS.start_stream_conversations(read_stream(spark, root, "conversation_events", 1), out, ckpt).awaitTermination()
    rows = CS.stored_contexts(spark, out).collect()
    got = {r["seq"]: r for r in rows}
    outcomes, turns, _ = plain.fold([r.asDict() for r in events.collect()])
    assert len(rows) == len(got) and {s: r["outcome"] for s, r in got.items()} == outcomes
    for seq, r in got.items():
        if r["outcome"] != "accepted":
            assert r["context"] is None
            continue
        stored = [(role, content) for role, content, s in turns[r["conversation_id"]] if s <= seq][-8:]
        assert [(t["role"], t["content"]) for t in r["context"]] == [("system", plain.SYSTEM_PROMPT)] + stored


def test_conversations_in_order_are_not_folded_again(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise AssertionError("no event was late")

    monkeypatch.setattr(CS, "message_contexts", fail)
    rows = [(1, "c", "create", None), (2, "c", "message", "a"), (2, "c", "message", "a"), (3, "d", "message", "b"), (4, "c", "message", None)]
    for i, part in enumerate((rows[:2], rows[1:])):
        spark.createDataFrame(part, CS.EVENT_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
    target = tmp_path / "events"
    target.mkdir()
    for i in (0, 1):
        _arrive(str(tmp_path / f"p{i}"), str(target), i)
        stream = spark.readStream.schema(CS.EVENT_SCHEMA).parquet(str(target))
        CS.start_stream_conversations(stream, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    got = {r["seq"]: r["outcome"] for r in CS.stored_contexts(spark, str(tmp_path / "out")).collect()}
    assert got == {2: "accepted", 3: "not_found", 4: "invalid"}


def test_stream_ingest_from_line_files(spark, sf001, tmp_path):
    import json
    import time

    from parlance.operators import telemetry as TL

    calls = read_table(spark, sf001, "model_calls")
    lines = [r["line"] for r in TL.call_telemetry_lines(calls).orderBy("request_id").collect()]
    folder = tmp_path / "incoming"
    folder.mkdir()
    empty_logs = read_table(spark, str(tmp_path / "none"), "inference_logs")
    empty_audit = read_table(spark, str(tmp_path / "none"), "ingest_events")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = len(lines) // 2
    (folder / "a.jsonl").write_text("\n".join(lines[:half]) + "\n")
    IS.start_stream_ingest_files(spark, str(folder), out, ckpt, empty_logs, empty_audit).awaitTermination()
    time.sleep(1.1)
    # A resend of the first line arrives in a later file and must not be stored again.
    (folder / "b.jsonl").write_text("\n".join([lines[0]] + lines[half:]) + "\n")
    IS.start_stream_ingest_files(spark, str(folder), out, ckpt, empty_logs, empty_audit).awaitTermination()
    stored = IS.stored_output(spark, out, "logs").collect()
    assert sorted(r["request_id"] for r in stored) == sorted(json.loads(x)["request_id"] for x in lines)
    assert len({r["id"] for r in stored}) == len(stored)
    receipts = IS.stored_output(spark, out, "receipts").count()
    assert receipts == len(lines) + 1


def test_stream_of_a_partitioned_store_table(spark, sf001, tmp_path):
    from parlance.plans.store import write_new

    store = str(tmp_path / "store")
    write_new(read_table(spark, sf001, "inference_logs"), store, "inference_logs")
    stream = read_stream(spark, store, "inference_logs")
    assert stream.columns == read_table(spark, sf001, "inference_logs").columns
    cells, ckpt = str(tmp_path / "cells"), str(tmp_path / "ckpt")
    DS.start_stream_dashboard(stream, cells, ckpt).awaitTermination()
    totals = [r for r in DS.sections(DS.latest_cells(spark, cells)).collect() if r["section"] == "totals"]
    assert totals[0]["count"] == read_table(spark, sf001, "inference_logs").count()


@pytest.mark.parametrize("parts", [1, 5])
def test_each_hour_is_published_once_and_all_logs_are_accounted_for(spark, odd_dir, tmp_path, parts):
    import datetime as dt
    import re
    from collections import defaultdict

    soon = F.when(F.col("id") % 37 == 0, "soon").otherwise(F.col("finished_at"))
    logs = read_table(spark, odd_dir, "inference_logs").withColumn("finished_at", soon)
    root, target, staged = _stage(spark, tmp_path, "inference_logs", logs, F.struct("created_at", "id"), parts)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(parts):
        _arrive(staged[i], target, i)
        if i % 2 == 0:
            HS.start_stream_hours(read_stream(spark, root, "inference_logs", 1), out, ckpt).awaitTermination()

    shape = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", re.ASCII)
    hour, grace, utc = dt.timedelta(hours=1), dt.timedelta(hours=1), dt.timezone.utc
    hours, aside = defaultdict(list), {}
    rows = logs.select("*", F.unix_seconds("created_at").alias("stored")).collect()
    for r in rows:
        stored = dt.datetime.fromtimestamp(r["stored"], utc)
        try:
            assert shape.fullmatch(r["finished_at"] or "")
            at = dt.datetime.fromisoformat(r["finished_at"])
            at = (at if at.tzinfo else at.replace(tzinfo=utc)).astimezone(utc).replace(minute=0, second=0, microsecond=0)
        except (AssertionError, ValueError):
            aside[r["id"]] = "unparseable"
            continue
        if stored >= at + hour + grace:
            aside[r["id"]] = "late"
        else:
            hours[at].append(r)
    last = dt.datetime.fromtimestamp(max(r["stored"] for r in rows), utc)
    want = {f"{at:%Y-%m-%d %H}": (len(own), sum(r["status"] == "error" for r in own), sum(r["total_tokens"] or 0 for r in own),
                                  round(sum(r["latency_ms"] for r in own) / len(own), 6)) for at, own in hours.items() if at + hour + grace <= last}
    got = HS.published_hours(spark, out).collect()
    assert {r["hour_bucket"]: (r["calls"], r["errors"], r["total_tokens"], round(r["avg_latency"], 6)) for r in got} == want
    assert len(got) == len(want) > 0
    assert {r["id"]: r["reason"] for r in HS.logs_set_aside(spark, out).collect()} == aside and len(set(aside.values())) == 2
