"""Intermediate results of the training-data jobs, written once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parlance.session import ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, without its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
