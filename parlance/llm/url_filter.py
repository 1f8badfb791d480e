"""Allow or block URLs by a list of hosts and path prefixes.

A listed entry (``example.com/de/``) fits its host and all subdomains where
the URL's path starts with the entry's; the longest fitting entry decides.

Every URL is expanded to the canonical entries that could fit it (each parent
host with each listed prefix length). A blocked Bloom filter of the listed
entries, one 64-bit word per block, drops nearly all of them on the spot;
the few left meet the list in an exact hash join, which removes false
positives. The filter has at most MAX_BLOCKS words however long the list is:
a longer list lets more candidates through to the join and changes no result.

Defined results: a null URL or one without ``://`` has an empty host and path
and is allowed; repeated rows are judged alike; an empty list allows all;
columns named host, path, rule or verdict are replaced, all others are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

MAX_BLOCKS = 1 << 20
BITS_PER_ENTRY = 16
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Four bits of a block's word for each hash."""
    return np.bitwise_or.reduce([np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63)) for shift in (40, 46, 52, 58)])


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The blocked Bloom filter of ``entries`` (one text column)."""
    wanted = max(1, entries.count() * BITS_PER_ENTRY // 64)
    blocks = min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())
    key = F.xxhash64(entries.columns[0])
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, shift).bitwiseAND(63).cast("int")) for shift in (40, 46, 52, 58)]
    word = bit[0].bitwiseOR(bit[1]).bitwiseOR(bit[2]).bitwiseOR(bit[3])
    filled = entries.select(key.bitwiseAND(blocks - 1).alias("block"), word.alias("word")).groupBy("block").agg(F.bit_or("word").alias("word")).toPandas()
    words = np.zeros(blocks, dtype=np.uint64)
    words[filled["block"].to_numpy(np.int64)] = filled["word"].to_numpy(np.int64).view(np.uint64)
    return words


RESULTS = ["host", "path", "rule", "verdict"]


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with host, path, rule and verdict; ``rules`` has host, path and verdict."""
    kept = [c for c in pages.columns if c.lower() not in RESULTS]
    packed = pages.select("url", F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in kept]).alias("page"))
    return _judge(packed, rules).select(*[F.col("page").getField(c).alias(c) for c in kept], *RESULTS)


def _judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    spark = pages.sparkSession
    rules = rules.select(F.translate("host", CAPITALS, SMALL).alias("host"), "path", "verdict").where("host is not null and path is not null")
    rules = rules.select(F.concat("host", "path").alias("rule"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    shape = rules.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
                      F.sort_array(F.collect_set(F.length("rule_path"))).alias("lengths")).first()
    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    if not shape["lengths"]:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    words = spark.sparkContext.broadcast(bloom_filter(rules.select("rule")))

    @F.pandas_udf("boolean")
    def maybe_listed(keys: pd.Series) -> pd.Series:
        hashes, table = keys.to_numpy(np.int64).view(np.uint64), words.value
        bits = _bits(hashes)
        return pd.Series(table[(hashes & np.uint64(len(table) - 1)).astype(np.int64)] & bits == bits)

    lengths = F.array(*map(F.lit, shape["lengths"]))
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(shape["labels"]))),
                          lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    candidates = (
        judged.where("url is not null").select("url", "host", "path")
        .select("url", F.explode(parents).alias("rule_host"), "path")
        .select("url", "rule_host", F.explode(prefixes).alias("rule_path"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .where(maybe_listed(F.xxhash64("rule")))
    )
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict"))
    fitting = (
        candidates.join(rules, ["rule", "rule_host", "rule_path"])
        .groupBy("url").agg(best.alias("best")).select(F.col("url").alias("judged_url"), "best")
    )
    return (
        judged.join(fitting, judged["url"] == fitting["judged_url"], "left")
        .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit("allow"))})
        .drop("judged_url", "best")
    )
