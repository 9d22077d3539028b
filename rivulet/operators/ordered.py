"""Order-dependent computations spread over many tasks.

A window ordered over a whole table runs in one task. These helpers split the order into blocks instead: an
exact per-block pass runs with one task per block, and only one row per block meets in a single ordered
window, so no task holds more than a block of rows (or one row per block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.joins import join_small

# Rows per block: consecutive values of an integral ordering key.
BLOCK = 4096


def prior_max(df: DataFrame, key: str, value: str, out: str, block: int = BLOCK) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows with a smaller ``key``; NULL for the first row.

    ``df`` has one row per ``key``, an integral column. Each block of ``block`` consecutive key values is
    scanned by its own window; the maxima of earlier blocks come from one small table with a row per block.
    """
    blk = "_prior_max_block"
    blocked = df.withColumn(blk, F.floor(F.col(key) / F.lit(block)))
    earlier_in_block = Window.partitionBy(blk).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_in_block", F.max(value).over(earlier_in_block))
    earlier_blocks = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    before = (blocked.groupBy(blk).agg(F.max(value).alias("_block_max"))
              .withColumn("_before_block", F.max("_block_max").over(earlier_blocks))
              .select(blk, "_before_block"))
    joined = join_small(within, before, blk, "left")
    return (joined.withColumn(out, F.greatest(F.col("_in_block"), F.col("_before_block")))
            .drop(blk, "_in_block", "_before_block"))


def number_rows(df: DataFrame, order: list, group: list[Column | str], out: str = "row_no") -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order``.

    ``group`` names coarse columns whose order agrees with ``order`` (for example the month of a date, or the
    file and block a line was read from). Positions inside a group come from a window over that group only;
    each group's offset is the number of rows in earlier groups, taken from one row per group. A NULL group
    sorts first, as in an ascending sort.
    """
    group_cols = [F.col(g) if isinstance(g, str) else g for g in group]
    names = [f"_group_{i}" for i in range(len(group_cols))]
    keyed = df.select("*", *[g.alias(n) for g, n in zip(group_cols, names)])
    earlier = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
               .select(*[F.col(n).alias("_of" + n) for n in names], "_offset"))
    local = F.row_number().over(Window.partitionBy(*names).orderBy(*order))
    numbered = keyed.withColumn("_local", local)
    same_group = None
    for n in names:
        test = F.col(n).eqNullSafe(F.col("_of" + n))
        same_group = test if same_group is None else same_group & test
    joined = join_small(numbered, offsets, same_group, "inner")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop(*names, *["_of" + n for n in names], "_offset", "_local"))
