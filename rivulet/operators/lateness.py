"""Deterministic replay of a streaming runner's late-data decisions over a logged stream.

Rows arrive in delivery batches (``arrival_batch``, ascending). Before batch ``b`` is processed the watermark
``wm`` is the greatest event time of the rows of all earlier batches. A row of window ``[start, end)`` is

* ``on_time`` when ``wm`` is NULL or ``wm < end`` (its window has not fired yet),
* ``late`` when ``wm < end + lateness`` (the window fired, but still accepts late rows),
* ``dropped`` otherwise.

These are the decisions of a Spark stream with ``withWatermark(time, lateness)`` when each delivery batch is
one micro-batch: Spark's watermark is that greatest event time minus the lateness, a window is emitted once the
watermark reaches its end, and rows of windows ending at or below the watermark are dropped.

The status depends only on the batch and the window, so the log is first reduced to one row per
(batch, window, key) with a partial count before anything is shuffled, and that reduced table is written to
the checkpoint folder. The per-batch watermark is a prefix maximum over one row per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import window_end, window_start
from rivulet.operators.joins import join_small, materialize
from rivulet.operators.ordered import prior_max

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def status(watermark, end, lateness_seconds: int) -> Column:
    """'on_time', 'late' or 'dropped' for a row of a window ending at ``end`` under ``watermark``."""
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    end = F.col(end) if isinstance(end, str) else end
    grace_end = F.timestamp_micros(F.unix_micros(end) + F.lit(lateness_seconds * 1_000_000))
    return (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
            .when(wm < grace_end, F.lit(LATE))
            .otherwise(F.lit(DROPPED)))


def batch_watermarks(per_batch_max: DataFrame, batch: str = "arrival_batch",
                     latest: str = "_latest") -> DataFrame:
    """One row per batch with ``watermark``: the greatest ``latest`` over all earlier batches."""
    return prior_max(per_batch_max, batch, latest, "watermark").select(batch, "watermark")


def classify_rows(rows: DataFrame, seconds: int = 60, lateness_seconds: int = 5,
                  batch: str = "arrival_batch", time: str = "publish_time") -> DataFrame:
    """Every row with ``window_start``, ``window_end`` and its ``status``; the watermark uses all rows."""
    per_batch = materialize(rows.groupBy(batch).agg(F.max(time).alias("_latest")))
    marks = batch_watermarks(per_batch, batch)
    windowed = (rows.withColumn("window_start", window_start(time, seconds))
                .withColumn("window_end", window_end("window_start", seconds)))
    joined = join_small(windowed, marks, batch, "left")
    return joined.withColumn("status", status("watermark", "window_end", lateness_seconds)).drop("watermark")


def classify_groups(counted: DataFrame, keys: list[str], seconds: int = 60, lateness_seconds: int = 5,
                    batch: str = "arrival_batch", time: str = "publish_time",
                    count: str = "tweet_count") -> DataFrame:
    """One row per (batch, window, keys) with ``count`` rows and their ``status``.

    ``counted`` holds the counted rows only, so the watermark follows them alone.
    """
    reduced = (counted.select(batch, window_start(time, seconds).alias("window_start"), *keys, time)
               .groupBy(batch, "window_start", *keys)
               .agg(F.count(F.lit(1)).alias(count), F.max(time).alias("_latest")))
    reduced = materialize(reduced)
    marks = batch_watermarks(reduced.groupBy(batch).agg(F.max("_latest").alias("_latest")), batch)
    joined = join_small(reduced.drop("_latest"), marks, batch, "left")
    return (joined.withColumn("window_end", window_end("window_start", seconds))
            .withColumn("status", status("watermark", "window_end", lateness_seconds))
            .drop("watermark"))


def final_counts(groups: DataFrame, keys: list[str], count: str = "tweet_count") -> DataFrame:
    """What an append-mode stream has emitted once every window closed: on-time and late rows together,
    one row per window and key."""
    return (groups.where(F.col("status") != F.lit(DROPPED))
            .groupBy("window_start", "window_end", *keys)
            .agg(F.sum(count).cast("bigint").alias(count)))


def panes(groups: DataFrame, keys: list[str], count: str = "tweet_count") -> DataFrame:
    """The runner's panes: one 'on_time' and one 'dropped' row per window and key (``arrival_batch`` NULL)
    and one 'late' row per window, key and delivery batch."""
    by_batch = F.when(F.col("status") == F.lit(LATE), F.col("arrival_batch")).cast("bigint")
    return (groups.withColumn("pane", F.col("status"))
            .withColumn("_pane_batch", by_batch)
            .groupBy("window_start", "window_end", *keys, "pane", "_pane_batch")
            .agg(F.sum(count).cast("bigint").alias(count))
            .withColumnRenamed("_pane_batch", "arrival_batch")
            .select("window_start", "window_end", *keys, "pane", "arrival_batch", count))


def status_totals(groups: DataFrame, count: str = "tweet_count") -> DataFrame:
    """Per window, all keys together: rows on time, late and dropped."""
    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == F.lit(name), F.col(count))), F.lit(0)).cast("bigint")
    return (groups.groupBy("window_start", "window_end")
            .agg(total(ON_TIME).alias("on_time"), total(LATE).alias("late"), total(DROPPED).alias("dropped")))
