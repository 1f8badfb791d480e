"""Per-key ordered windows that stay balanced when one key is huge.

Most transcript jobs look at a bounded number of earlier rows of the same
conversation (the last eight messages, the previous row). Partitioning such a
window by conversation alone sends a conversation to one task, and one busy
conversation may hold a large share of all rows. ``split_hot_keys`` cuts
every key with more than ``max_rows`` rows into ordered blocks of about
``max_rows`` rows and copies into each block the ``lookback`` rows that
precede it from earlier blocks (its halo). A window partitioned by
``(key, _block)`` then sees exactly the rows it would see partitioned by the
key alone; results are read only from rows with ``_halo`` false.

Cost for keys below the threshold: one aggregation of row counts per key and
a broadcast join against the hot keys, whose number is bounded by
``rows / max_rows``. Hot keys add at most ``lookback`` copied rows per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.session import materialize

# Rows per window partition beyond which a key is split into blocks.
DEFAULT_MAX_ROWS = 2_000_000

BLOCK = "_block"
HALO = "_halo"
SPLIT = "_split"


def hot_keys(df: DataFrame, key: str, order: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame | None:
    """Keys with more than ``max_rows`` rows, with the ``order`` values that cut
    them into blocks of about equal row counts; None when no key is that large.

    Deciding this once, when the plan is built, keeps the plan of ordinary
    data free of the splitting steps. The table has at most
    ``rows / max_rows`` rows, which bounds the broadcast that uses it.
    """
    large = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > F.lit(max_rows)))
    most = large.agg(F.max("_n")).first()[0]
    if most is None:
        return None
    pieces = -(-most // max_rows)
    shares = [i / pieces for i in range(1, pieces)]
    return (
        df.join(F.broadcast(large), on=key, how="left_semi").groupBy(key)
        .agg(F.array_distinct(F.percentile_approx(order, shares, 100 * pieces)).alias("_cuts"))
    )


def split_hot_keys(df: DataFrame, key: str, order: str, lookback: int,
                   max_rows: int = DEFAULT_MAX_ROWS, hot: DataFrame | None | bool = True) -> DataFrame:
    """``df`` plus ``_block``, ``_halo`` and ``_split`` columns, with halo rows added.

    ``order`` must be numeric and unique within a key. ``hot`` is the result
    of ``hot_keys`` when already known (None: no hot keys); by default it is
    computed here.
    """
    if hot is True:
        hot = hot_keys(df, key, order, max_rows)
    if hot is None:
        return df.withColumn(BLOCK, F.lit(0).cast("long")).withColumn(HALO, F.lit(False)).withColumn(SPLIT, F.lit(False))
    stats = hot
    tagged = df.join(F.broadcast(stats), on=key, how="left")
    block = F.size(F.filter("_cuts", lambda cut: cut < F.col(order))).cast("long")
    tagged = tagged.withColumn(BLOCK, F.when(F.col("_cuts").isNull(), 0).otherwise(block)).withColumn(SPLIT, F.col("_cuts").isNotNull())
    base = tagged.drop("_cuts").withColumn(HALO, F.lit(False))
    if lookback <= 0:
        return base

    hot_rows = tagged.filter(F.col("_cuts").isNotNull()).drop("_cuts")
    in_block = Window.partitionBy(key, BLOCK).orderBy(F.col(order).desc())
    tails = hot_rows.withColumn("_from_end", F.row_number().over(in_block)).filter(F.col("_from_end") <= lookback)
    counts = hot_rows.groupBy(key, BLOCK).agg(F.count(F.lit(1)).alias("_rows"))
    following = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(1, lookback)
    nxt = counts.withColumn(
        "_next", F.collect_list(F.struct(F.col(BLOCK).alias("b"), F.col("_rows").alias("n"))).over(following)
    ).select(key, BLOCK, "_next")
    halo = (
        tails.join(nxt, on=[key, BLOCK], how="inner")
        .select("*", F.posexplode("_next").alias("_pos", "_target"))
        .withColumn(
            "_between",
            F.aggregate(F.slice("_next", 1, F.col("_pos")), F.lit(0).cast("long"), lambda acc, x: acc + x["n"]),
        )
        .filter(F.col("_from_end") - F.lit(1) + F.col("_between") < F.lit(lookback))
        .withColumn(BLOCK, F.col("_target.b"))
        .drop("_next", "_pos", "_target", "_between", "_from_end")
        .withColumn(HALO, F.lit(True))
    )
    return base.unionByName(halo)


def key_window(key: str, order: str) -> Window:
    """The ordered window over a key's rows after ``split_hot_keys``."""
    return Window.partitionBy(key, BLOCK).orderBy(order)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop halo copies and the helper columns."""
    return df.filter(~F.col(HALO)).drop(HALO, BLOCK, SPLIT)


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def positions(df: DataFrame, key: str, order: str, max_rows: int = DEFAULT_MAX_ROWS,
              name: str = "position") -> DataFrame:
    """Add ``name``: 1 for the smallest ``order`` of each key, rising by one.

    A hot key is numbered block by block: each block's row numbers are offset
    by the row counts of the key's earlier blocks, so no task sees more than
    about ``max_rows`` rows of one key.
    """
    blocked = split_hot_keys(df, key, order, 0, max_rows)
    counts = blocked.groupBy(key, BLOCK).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    numbered = blocked.withColumn("_rn", F.row_number().over(Window.partitionBy(key, BLOCK).orderBy(order)))
    return (
        numbered.join(offsets, on=[key, BLOCK], how="inner")
        .withColumn(name, F.col("_offset") + F.col("_rn"))
        .drop("_offset", "_rn", BLOCK, HALO, SPLIT)
    )


def last_before(blocked: DataFrame, key: str, order: str, values: dict[str, Column], split: bool = True) -> DataFrame:
    """For each row, the last non-null value of each expression among the
    earlier rows (by ``order``) of the same key, as columns named by
    ``values``' keys.

    ``blocked`` comes from ``split_hot_keys`` with no look-back; ``split``
    is False when no key was split, which skips the carry. Each block
    is scanned on its own; a split key's later blocks take a carry-in, the
    last non-null value of the blocks before them, computed from one summary
    row per block (bounded by rows / max_rows, so it is broadcast).
    """
    staged = blocked.select("*", *[e.alias(f"_e_{n}") for n, e in values.items()])
    earlier = Window.partitionBy(key, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select("*", *[F.last(f"_e_{n}", ignorenulls=True).over(earlier).alias(f"_l_{n}") for n in values])
    if not split:
        return local.select(*blocked.columns, *[F.col(f"_l_{n}").alias(n) for n in values])
    summary = staged.filter(F.col(SPLIT)).groupBy(key, BLOCK).agg(
        *[F.max_by(f"_e_{n}", F.when(F.col(f"_e_{n}").isNotNull(), F.col(order))).alias(f"_s_{n}") for n in values]
    )
    previous = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        key, BLOCK, *[F.last(f"_s_{n}", ignorenulls=True).over(previous).alias(f"_c_{n}") for n in values]
    ).filter(F.col(BLOCK) > 0)
    joined = local.join(F.broadcast(carry), on=[key, BLOCK], how="left")
    return joined.select(
        *blocked.columns,
        *[F.coalesce(F.col(f"_l_{n}"), F.col(f"_c_{n}")).alias(n) for n in values],
    )


def global_rank(df: DataFrame, order: Column, ties: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: 1 for the smallest ``order``, ties broken by ``ties``
    ascending, rising by one.

    The rows are sorted across partitions by ``order`` and ``ties`` together,
    so equal ``order`` values spread like others. A row's number is its place
    in its partition after the rows of the partitions before.
    """
    placed = materialize(df.withColumn("_order", order).orderBy("_order", *ties).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)  # a partition's ids share their upper bits
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), on="_part")
    return numbered.withColumn(
        name, F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).drop("_order", "_place", "_part", "_offset")
