"""Rows whose extra columns may have any name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

OWN = ("doc_id", "text")


def keeping_others(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` applied to doc_id, text and one column that holds all others,
    with the columns of ``docs`` given back afterwards.

    ``work`` may so name its own columns freely, and no name of an extra
    column, dotted ones included, can clash with them.
    """
    others = [c for c in docs.columns if c.lower() not in OWN]
    packed = [F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in others]).alias("_others")] if others else []
    done = work(docs.select(*OWN, *packed))
    return done.select(*[F.col("_others").getField(c).alias(c) if c in others else F.col(c) for c in docs.columns])
