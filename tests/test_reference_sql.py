"""Each query that has reference SQL beside its code equals that SQL run by
DuckDB over the same tables."""

import datetime as dt
import importlib
import inspect
import math
import os
import pkgutil

import duckdb
import pytest

import parlance.jobs
import parlance.operators

TABLES = ["chat_threads", "chat_messages", "inference_logs", "ingest_events", "telemetry_payloads",
          "conversation_events", "model_calls", "provider_responses"]


def _reference_sql():
    jobs = {}
    for info in pkgutil.iter_modules(parlance.jobs.__path__):
        module = importlib.import_module(f"parlance.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__:
                jobs[name] = fn
    found = []
    for info in pkgutil.iter_modules(parlance.operators.__path__):
        module = importlib.import_module(f"parlance.operators.{info.name}")
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                found.append((name[:-4].lower(), jobs[name[:-4].lower()], value))
    return sorted(found, key=lambda x: x[0])


CASES = _reference_sql()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def test_every_reference_sql_has_a_job():
    assert len(CASES) >= 15


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_reference_sql(spark, sf001, name, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    expected = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, sf001).collect()), key=repr)
    assert got == expected
