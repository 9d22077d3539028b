"""The windowed count job and its variants, replayed over the log in delivery order.

A streaming run's output depends on how deliveries were cut into micro-batches. Replaying the log by its
``arrival_batch`` gives the result a live run emits when each delivery batch is one micro-batch, and gives it
the same way every time. ``rivulet.streaming.jobs.start_windowed_counts`` is the live form of the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.time import processing_clock
from rivulet.operators import lateness
from rivulet.operators import messages as ops
from rivulet.sources.tables import read_messages as read_log

# Default window length and allowed lateness of the count job, in seconds.
WINDOW_SECONDS = 60
LATENESS_SECONDS = 5


def _counted_groups(spark: SparkSession, tables_dir: str, key: str = "source", seconds: int = WINDOW_SECONDS,
                   lateness_seconds: int = LATENESS_SECONDS, count: str = "tweet_count") -> DataFrame:
    """Counted rows reduced to (delivery batch, window, key) with each group's lateness status."""
    counted = ops.counted_messages(read_log(spark, tables_dir), key)
    return lateness.classify_groups(counted, [key], seconds, lateness_seconds, count=count)


def windowed_counts(spark: SparkSession, tables_dir: str, seconds: int = WINDOW_SECONDS,
                    lateness_seconds: int = LATENESS_SECONDS, clock=None) -> DataFrame:
    """Messages per source per tumbling window once every window has closed: on-time and accepted late rows
    count, rows later than the allowed lateness are dropped. ``processing_time`` is the emission clock."""
    groups = _counted_groups(spark, tables_dir, "source", seconds, lateness_seconds)
    final = lateness.final_counts(groups, ["source"])
    return final.withColumn("processing_time", processing_clock(clock))


def windowed_counts_broker_watermark(spark: SparkSession, tables_dir: str, seconds: int = WINDOW_SECONDS,
                                     clock=None) -> DataFrame:
    """The windowed counts under a broker's watermark, which waits for the oldest message that isn't acknowledged yet. No
    logged message is late then, so these are Spark's window counts over the whole log."""
    counted = ops.counted_messages(read_log(spark, tables_dir), "source")
    return ops.count_per_key(counted, "source", seconds).withColumn("processing_time", processing_clock(clock))


def windowed_counts_legacy(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """The windowed counts in the original three-column layout: processing time, source, count."""
    return windowed_counts(spark, tables_dir, clock=clock).select("processing_time", "source", "tweet_count")


def hourly_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed count job with one-hour windows."""
    return windowed_counts(spark, tables_dir, seconds=3600).drop("processing_time")


def windowed_counts_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed count job keyed by the post language instead of the client source."""
    groups = _counted_groups(spark, tables_dir, "lang", count="message_count")
    return lateness.final_counts(groups, ["lang"], count="message_count")


def window_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panes a runner fires: one on-time count per window and source, one late pane per window, source
    and delivery batch, and the dropped rows per window and source."""
    return lateness.panes(_counted_groups(spark, tables_dir), ["source"])


def lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, all sources together: counted rows on time, late but accepted, and too late."""
    return lateness.status_totals(_counted_groups(spark, tables_dir))


def allow_lateness(spark: SparkSession, tables_dir: str, seconds: int = WINDOW_SECONDS,
                   lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Every log row with its window and whether a streaming window still accepts it; the watermark follows
    all rows and payloads are not read."""
    rows = read_log(spark, tables_dir).select("message_id", "arrival_batch", "publish_time")
    classified = lateness.classify_rows(rows, seconds, lateness_seconds)
    return classified.select("message_id", "arrival_batch", "window_start", "status")


# What `allow_lateness` returns, stated in SQL for DuckDB: each log row's status, the watermark of a batch
# being the greatest publish time of all earlier batches.
ALLOW_LATENESS_SQL = """
WITH per_batch AS (
    SELECT arrival_batch, max(epoch_us(publish_time)) AS latest FROM topic_messages GROUP BY arrival_batch
), marks AS (
    SELECT arrival_batch,
           max(latest) OVER (ORDER BY arrival_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
    FROM per_batch
), rows AS (
    SELECT m.message_id, m.arrival_batch,
           epoch_us(m.publish_time) - ((epoch_us(m.publish_time) % 60000000) + 60000000) % 60000000 AS ws, marks.wm
    FROM topic_messages m JOIN marks USING (arrival_batch)
)
SELECT message_id, arrival_batch, make_timestamp(ws) AS window_start,
       CASE WHEN wm IS NULL OR wm < ws + 60000000 THEN 'on_time'
            WHEN wm < ws + 65000000 THEN 'late' ELSE 'dropped' END AS status
FROM rows
"""
