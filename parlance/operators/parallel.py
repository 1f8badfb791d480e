"""Spreading CPU-heavy row work over every core.

Regular expressions and JSON parsing cost far more per row than the scan
that feeds them. A large input already arrives in many splits; a small one
(a single file with one row group) arrives as one task. ``spread`` adds a
round-robin repartition only in that second case, so large inputs are never
shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least the default parallelism, repartitioning only when
    its current partition count is below it."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the input's splits.
        return df
    if current >= target:
        return df
    return df.repartition(target)
