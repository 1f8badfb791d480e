"""From raw documents to training batches.

Each stage takes (spark, docs, tables folder) and returns the rows that the
next one works on; ``run`` writes what a stage returns and reads it back, so
a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.llm import decontamination, near_duplicates, packing, personal_data, quality_rules
from parlance.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike the trusted ones."""
    return quality_rules.keep_documents(docs, quality_rules.ngram_log_ratios(docs, quality_rules.trusted_documents(spark, root)))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the test benchmarks."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assign every piece of every document, with its text, to a training batch."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed batches."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
