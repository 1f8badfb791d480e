"""Jobs that hand over or delete what is stored about conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import subjects as ops
from parlance.plans.store import write_new
from parlance.sources import read_table

# Spark's own JSON format would cut times to milliseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_export(spark: SparkSession, root: str, folder: str) -> None:
    """Every conversation as one line of the JSON-lines files in ``folder``,
    which must not exist yet."""
    documents = ops.export_conversations(read_table(spark, root, "chat_threads"), read_table(spark, root, "chat_messages"))
    documents.write.options(ignoreNullFields=False, **EXACT_TIMES).json(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that ``write_export`` wrote."""
    layout = ops.export_conversations(*(spark.createDataFrame([], read_table(spark, folder, t).schema) for t in ("chat_threads", "chat_messages")))
    return spark.read.schema(layout.schema).options(**EXACT_TIMES).json(folder)


def erase_cancelled(spark: SparkSession, root: str, out: str) -> None:
    """A new store under ``out`` with all that ``root`` holds but cancelled
    conversations and what belongs to them.

    ``root`` stays as it is until its owner replaces it, so a run that stopped
    is repeated into another folder and nothing is half deleted.
    """
    for name, rows in ops.without_cancelled({name: read_table(spark, root, name) for name in ops.HOLDS_CONVERSATIONS}).items():
        write_new(rows, out, name)
