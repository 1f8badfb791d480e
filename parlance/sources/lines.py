"""Raw telemetry lines from text files of any size.

Files count in order of modification time, then path, and their lines in the
order they stand there. A line's arrival order is the size of all earlier
files, plus where its split starts in the file, plus its number in that
split: a split never has more lines than bytes, so the order is exact and no
two lines share a number. Only one row per file or split is ever ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlance.session import materialize, prepare


def with_places(lines: DataFrame) -> DataFrame:
    """``body``, ``arrived_at`` and where each line stands, from a text scan."""
    return lines.select(
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def in_arrival_order(lines: DataFrame, start: int = 0) -> DataFrame:
    """``arrival_seq`` (from ``start``), ``arrived_at`` and ``body`` of the
    non-empty lines among rows of :func:`with_places`."""
    placed = materialize(lines.withColumn("_row", F.monotonically_increasing_id()))
    splits = placed.groupBy("_file", "_split").agg(F.min("_row").alias("_first"), F.max("_size").alias("_size"), F.min("arrived_at").alias("_time"))
    files = splits.groupBy("_file").agg(F.max("_size").alias("_size"), F.min("_time").alias("_time"))
    earlier = Window.orderBy("_time", "_file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("_file", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    starts = splits.join(before, on="_file").select("_file", "_split", "_first", "_before")
    return (
        placed.join(starts, on=["_file", "_split"]).filter(F.col("body").rlike(r"\S"))
        .select((F.lit(start) + F.col("_before") + F.col("_split") + F.col("_row") - F.col("_first")).alias("arrival_seq"), "arrived_at", "body")
    )


def read_payload_lines(spark: SparkSession, path: str) -> DataFrame:
    """``arrival_seq``, ``arrived_at`` and ``body`` for every non-empty line
    under ``path``."""
    prepare(spark)
    return in_arrival_order(with_places(spark.read.text(path)))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line under ``path``, empty ones included: ``file`` (its name),
    ``line_number`` from 1 in each file, ``arrival_seq`` rising with file
    name, then line, ``arrived_at`` and ``body``.

    Only line feeds end a line. The reader drops a byte-order mark at the
    start of a file; it shows as three bytes more than the lines account for
    and is put back, since it makes the first line invalid JSON.
    """
    prepare(spark)
    placed = materialize(with_places(spark.read.option("lineSep", "\n").text(path)).withColumn("_row", F.monotonically_increasing_id()))
    splits = placed.groupBy("_file", "_split").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"),
        F.sum(F.octet_length("body") + 1).alias("_bytes"), F.max("_size").alias("_size"))
    name = F.element_at(F.split("_file", "/"), -1)
    files = splits.groupBy("_file").agg((F.max("_size") - F.sum("_bytes")).isin(2, 3).alias("_marked"))
    earlier = Window.orderBy(name, "_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.join(files, on="_file").select(
        "_file", "_split", "_first", "_marked",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_lines").over(in_file), F.lit(0)).alias("_before_in_file"))
    place = F.col("_row") - F.col("_first")
    number = F.col("_before_in_file") + place + 1
    return placed.join(starts, on=["_file", "_split"]).select(
        name.alias("file"), number.alias("line_number"), (F.col("_before") + place).alias("arrival_seq"), "arrived_at",
        F.when(F.col("_marked") & (number == 1), F.concat(F.lit("\ufeff"), F.col("body"))).otherwise(F.col("body")).alias("body"))
