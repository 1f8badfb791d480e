"""Forecast of hourly call counts.

A forecast starts from the mean count and adds how much each hour of the day,
then each hour of the week, usually differs from it. Such a pattern counts only
as far as it stands out from chance: it is scaled by 1 - 1/F, where F compares
the variance between the pattern's hours with that within them. Without any
rhythm in the history the forecast is its mean.

Logs are counted per hour first; all else works on one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.session import materialize

DAY, WEEK = 24, 7 * 24


def hourly_calls(logs: DataFrame) -> DataFrame:
    """(hour, calls) from the hour of the earliest to that of the latest log;
    ``hour`` counts from 1970, and hours without logs have 0 calls."""
    counted = (
        logs.filter(F.col("created_at").isNotNull())
        .groupBy(F.floor(F.unix_seconds("created_at") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("calls"))
    )
    hours = counted.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).select(F.explode(F.sequence("a", "b")).alias("hour"))
    return hours.join(counted, on="hour", how="left").select("hour", F.coalesce("calls", F.lit(0)).alias("calls"))


def _phase(period: int) -> Column:
    return F.pmod(F.col("hour"), F.lit(period))


def _pattern(fitted: DataFrame, period: int) -> DataFrame:
    """(phase, step): what each hour of the period adds to the forecast."""
    rest = F.col("calls") - F.col("forecast")
    hours = fitted.groupBy(_phase(period).alias("phase")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(rest).alias("mean"), F.var_pop(rest).alias("spread"))
    groups = F.count(F.lit(1))
    between = F.try_divide(F.sum(F.col("n") * F.col("mean") ** 2), groups)
    within = F.try_divide(F.sum(F.col("n") * F.col("spread")), F.sum("n") - groups)
    # With a single period nothing tells a rhythm from chance, so it counts for nothing.
    ratio = F.coalesce(F.try_divide(within, between), F.lit(1.0))
    weight = F.greatest(F.lit(0.0), 1 - ratio)
    return hours.crossJoin(F.broadcast(hours.agg(weight.alias("weight")))).select("phase", (F.col("mean") * F.col("weight")).alias("step"))


def forecast_calls(history: DataFrame, hours: DataFrame) -> DataFrame:
    """``hours`` with ``forecast``, made from ``history`` (hour, calls)."""
    level = F.broadcast(history.agg(F.avg("calls").alias("forecast")))
    fitted, ahead = history.crossJoin(level), hours.crossJoin(level)
    for period in (DAY, WEEK):
        steps = F.broadcast(_pattern(fitted, period))
        fitted, ahead = (
            rows.withColumn("phase", _phase(period)).join(steps, on="phase", how="left")
            .withColumn("forecast", F.col("forecast") + F.coalesce("step", F.lit(0.0))).drop("phase", "step")
            for rows in (fitted, ahead))
    return ahead.withColumn("forecast", F.greatest(F.col("forecast"), F.lit(0.0)))


def forecast_hourly_calls(logs: DataFrame) -> DataFrame:
    """The latest week's calls per hour beside what the time before it forecasts.

    There are no rows when the history before that week is shorter than a week.
    """
    calls = materialize(hourly_calls(logs))
    first, last = calls.agg(F.min("hour"), F.max("hour")).first()
    if first is None or last - first + 1 < 2 * WEEK:
        calls = calls.limit(0)
    start = F.lit((last or 0) - WEEK)
    tested = forecast_calls(calls.filter(F.col("hour") <= start), calls.filter(F.col("hour") > start))
    return tested.select(
        F.date_format(F.timestamp_seconds(F.col("hour") * 3600), "yyyy-MM-dd HH").alias("hour_bucket"),
        "calls", F.col("forecast").alias("predicted_calls"))
