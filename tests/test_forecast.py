from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parlance.operators import forecast as C
from parlance.sources import read_table

START = datetime(2026, 3, 2)


def _logs(spark, counts):
    """Logs made up for the test: ``counts[i]`` of them in hour i."""
    hours = spark.createDataFrame([(START + timedelta(hours=i, minutes=7), n) for i, n in enumerate(counts)], "created_at timestamp, n int")
    return hours.filter("n > 0").select("created_at", F.explode(F.sequence(F.lit(1), "n")))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_mean(spark, data_dir, folder):
    logs = read_table(spark, f"{data_dir}/{folder}", "inference_logs")
    rows = C.forecast_hourly_calls(logs).orderBy("hour_bucket").collect()
    times = [r[0] for r in logs.select(F.date_format("created_at", "yyyy-MM-dd HH")).collect()]
    assert len(rows) == 168 and rows[-1]["hour_bucket"] == max(times)
    assert all(r["calls"] == times.count(r["hour_bucket"]) for r in rows[::24])
    first, test = (datetime.strptime(t, "%Y-%m-%d %H") for t in (min(times), rows[0]["hour_bucket"]))
    mean = sum(t < rows[0]["hour_bucket"] for t in times) / ((test - first).total_seconds() / 3600)
    error = sum((r["calls"] - r["predicted_calls"]) ** 2 for r in rows)
    assert error < 0.8 * sum((r["calls"] - mean) ** 2 for r in rows)


def test_daily_and_weekly_rhythm_is_learnt_from_the_history_alone(spark):
    week = [1 if h // 24 > 4 else 2 + h % 24 // 6 for h in range(168)]
    same = {r[0]: r[2] for r in C.forecast_hourly_calls(_logs(spark, week * 4)).collect()}
    assert [round(same[k], 6) for k in sorted(same)] == week
    # Other calls in the tested week, over the same hours, change no forecast.
    other = {r[0]: r[2] for r in C.forecast_hourly_calls(_logs(spark, week * 3 + [0] * 167 + [9])).collect()}
    assert other == same


def test_short_histories(spark):
    assert C.forecast_hourly_calls(_logs(spark, [1] * 335)).count() == 0
    assert C.forecast_hourly_calls(_logs(spark, [0])).count() == 0
    rows = C.forecast_hourly_calls(_logs(spark, [3] * 168 + [1] * 168)).collect()
    assert len(rows) == 168 and {tuple(r)[1:] for r in rows} == {(1, 3.0)}
