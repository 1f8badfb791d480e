import datetime as dt

from parlance.operators import dashboard as D
from parlance.sources import read_table
from parlance.sources.tables import SCHEMAS


def _logs(spark, rows):
    t = dt.datetime(2026, 3, 2, 10, 30)
    full = []
    for i, (status, latency, tokens) in enumerate(rows):
        full.append((i + 1, f"r{i}", "c", "c", "mock", "m", status, latency, None, None, tokens,
                     None, None, None, None, "s", "f", "{}", t))
    return spark.createDataFrame(full, SCHEMAS["inference_logs"])


def test_totals_and_cards(spark):
    empty = _logs(spark, [])
    assert tuple(D.dashboard_totals(empty).first()) == (0, None, None, None, None)
    assert tuple(D.summary_cards(empty).first()) == (0, 0, 0, 0)
    four = _logs(spark, [("success", 100, 10), ("success", 200, None), ("error", 50, None), ("timeout", 52, 5)])
    assert tuple(D.dashboard_totals(four).first()) == (4, 2, 1, 100.5, 15)
    assert tuple(D.summary_cards(four).first()) == (4, 2, 1, 101)
    neg = _logs(spark, [("success", -2, None), ("success", -3, None)])
    assert D.summary_cards(neg).first()["mean_latency"] == -2


def test_summary_equals_separate_reports(spark, sf001):
    logs = read_table(spark, sf001, "inference_logs")
    row = D.dashboard_summary(logs).first()
    assert tuple(row["totals"]) == tuple(D.dashboard_totals(logs).first())
    mix = D.provider_mix(logs).orderBy("rank").collect()
    assert [(p["provider"], p["count"]) for p in row["by_provider"]] == [(m["provider"], m["count"]) for m in mix]
    hours = D.hourly_throughput(logs).orderBy("hour_bucket").collect()
    assert [(h["hour_bucket"], h["count"]) for h in row["latency_points"]] == [(h["hour_bucket"], h["count"]) for h in hours]
    recent = D.recent_logs(logs).orderBy("rank").collect()
    assert [r["request_id"] for r in row["recent_logs"]] == [r["request_id"] for r in recent]
    assert sum(m["count"] for m in mix) == logs.count()


def test_empty_summary(spark):
    row = D.dashboard_summary(_logs(spark, [])).first()
    assert tuple(row["totals"]) == (0, None, None, None, None)
    assert row["by_provider"] == [] and row["latency_points"] == [] and row["recent_logs"] == []


def test_percentiles_within_rank_error(spark, sf001):
    logs = read_table(spark, sf001, "inference_logs")
    got = {r["provider"]: r for r in D.latency_percentiles_by_provider(logs).collect()}
    by = {}
    for r in logs.select("provider", "latency_ms").collect():
        by.setdefault(r["provider"], []).append(r["latency_ms"])
    import math

    for provider, values in by.items():
        values.sort()
        n = len(values)
        for p, col in ((0.5, "p50_latency"), (0.95, "p95_latency"), (0.99, "p99_latency")):
            v = got[provider][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = math.ceil(p * n)
            assert v in values and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_conversations_within_error(spark, sf001):
    logs = read_table(spark, sf001, "inference_logs")
    import collections

    exact = collections.defaultdict(set)
    for r in logs.select("created_at", "conversation_id").collect():
        if r["conversation_id"] is not None:
            exact[r["created_at"].strftime("%Y-%m-%d %H")].add(r["conversation_id"])
    for r in D.distinct_conversations_by_hour(logs).collect():
        e = len(exact[r["hour_bucket"]])
        assert abs(r["conversations"] - e) <= max(1, 0.05 * e)


def _parse_iso_plain(text):
    import re

    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?", text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        micros = int((frac or ".")[1:].ljust(6, "0") or 0)
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return value


def test_client_time_parsing(spark, sf001, odd_dir):
    from pyspark.sql import functions as F

    from parlance.functions.text import parse_iso

    extra = ["2026-03-02 10:00:00", "2026-02-30T00:00:00Z", "2026-03-02T10:00:00.1234567+00:00", "soon", "",
             "2026-03-02T24:00:00", "2026-03-02T10:00:00-05:30", "2026-03-02T10:00:00.5Z", "2026-03-02T10:00"]
    for root in (sf001, odd_dir):
        values = [r[0] for r in read_table(spark, root, "inference_logs").select("finished_at").collect()] + extra
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = [r[0] for r in df.select(parse_iso(F.col("t"))).collect()]
        assert got == [_parse_iso_plain(v) for v in values]


def test_session_mismatch_and_model_day_percentiles(spark, sf001):
    logs = read_table(spark, sf001, "inference_logs")
    rows = logs.collect()
    odd = [r for r in rows if r["session_id"] != r["conversation_id"]]
    got = D.session_mismatch_report(logs).collect()
    assert sum(r["logs"] for r in got) == len(odd)
    per = D.latency_percentiles_by_model_day(logs).collect()
    assert sum(r["calls"] for r in per) == len(rows)
    for r in per:
        assert r["p50_latency"] <= r["p95_latency"] <= r["p99_latency"]
