from datetime import date, datetime

from pyspark.sql import functions as F

from parlance.operators import service as S
from parlance.sources import SCHEMAS


def _at(minute: int, second: int = 0) -> datetime:
    return datetime(2026, 3, 2, 10, minute, second)


def _rows(spark, table, rows):
    """Rows of a stored table made up for a test; columns not given are null."""
    names = [c.strip().split(" ")[0] for c in SCHEMAS[table].split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_runs_of_failures_end_at_the_next_success(spark):
    steps = ["error", "success", "error", "timeout", "error", "success", "success", "error"]
    logs = _rows(spark, "inference_logs", [
        {"id": i, "provider": " OpenAI" if i % 2 else "openai", "status": s, "created_at": _at(i)} for i, s in enumerate(steps)
    ] + [{"id": 100, "provider": None, "status": "error", "created_at": _at(30)}])
    expected = [
        ("mock", 100, 100, 1, _at(30), None),
        ("openai", 0, 0, 1, _at(0), _at(1)),
        ("openai", 2, 4, 2, _at(2), _at(5)),
        ("openai", 7, 7, 1, _at(7), None),
    ]
    # The second run cuts the provider into blocks of about two rows.
    for max_rows in (1000, 2):
        assert sorted(map(tuple, S.provider_failure_runs(logs, max_rows).collect())) == expected
    assert S.provider_failure_runs(logs.limit(0)).collect() == []


def test_peak_counts_calls_running_when_one_starts(spark):
    spans = [(_at(0), _at(5)), (_at(1), _at(3)), (_at(3), _at(3)), (_at(3), _at(4)), (_at(4), _at(2)), (_at(10), _at(11))]
    calls = _rows(spark, "model_calls", [{"provider": "mock", "started_at": a, "finished_at": b} for a, b in spans])
    # At minute 3 the first call runs, the second has just finished, and two start.
    assert list(map(tuple, S.peak_concurrent_calls(calls).collect())) == [("mock", date(2026, 3, 2), 6, 3, _at(3))]
    assert S.peak_concurrent_calls(calls.limit(0)).collect() == []


def test_cost_reads_either_name_of_a_count(spark):
    usages = ['{"usage":{"prompt_tokens":5,"completion_tokens":2}}', '{"usage":{"prompt_tokens":"5","input_tokens":7.0,"output_tokens":1}}',
              '{"usage":[1]}', "not json", None]
    messages = _rows(spark, "chat_messages", [
        {"id": i, "conversation_id": "a", "role": "assistant", "created_at": _at(i), "token_count": 10 if i == 0 else None, "metadata_json": u}
        for i, u in enumerate(usages)] + [{"id": 9, "conversation_id": "a", "role": "user", "created_at": _at(9)}])
    assert list(map(tuple, S.conversation_cost_by_day(messages, _rows(spark, "chat_threads", [])).collect())) == [
        ("a", date(2026, 3, 2), None, 5, 10, 4, 12, 3)]


def test_trace_has_one_row_per_request(spark):
    calls = _rows(spark, "model_calls", [{"request_id": "r1", "started_at": _at(2)}, {"request_id": "r1", "started_at": _at(1)}])
    audit = _rows(spark, "ingest_events", [{"request_id": None, "created_at": _at(3)}, {"request_id": "r2", "created_at": _at(4)}])
    payloads = _rows(spark, "telemetry_payloads", [{"arrival_seq": 1, "arrived_at": _at(5), "body": '{"request_id": "r3"}'}])
    messages = _rows(spark, "chat_messages", [
        {"role": "assistant", "created_at": _at(6), "metadata_json": '{"request_id": "r1"}'},
        {"role": "assistant", "created_at": _at(6), "metadata_json": '{"request_id": 4}'},
        {"role": "user", "created_at": _at(6), "metadata_json": '{"request_id": "r5"}'}])
    traced = S.trace_requests(calls, _rows(spark, "provider_responses", []), payloads, _rows(spark, "inference_logs", []), audit, messages)
    assert sorted(map(tuple, traced.collect()), key=str) == [
        ("r1", _at(1), None, None, None, None, _at(6)), ("r2", None, None, None, None, _at(4), None)]
    assert traced.filter(F.col("request_id").isNull()).count() == 0
