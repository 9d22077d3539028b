"""Jobs over the message log: decoding, keys, windows, per-key counts and the raw post export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions.time import processing_clock
from rivulet.operators import messages as ops
from rivulet.session import scratch_path
from rivulet.sources import sinks
from rivulet.sources.tables import read_messages as read_log
from rivulet.sources.tables import table_path
from rivulet.streaming import jobs
from rivulet.streaming.sources import message_stream

# Instant injected as the processing clock by default, so reruns of the stamping job give identical rows.
FIXED_CLOCK = "2024-03-06T12:00:00.750Z"
# Log files taken at a time while a stream works through a backlog.
FILES_PER_BATCH = 1000


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log read as a stream against the declared schema and landed unchanged: every row, payload bytes
    untouched, undecodable ones included."""
    out = scratch_path(spark, "read-messages")
    query = jobs.start_copy(message_stream(spark, table_path(tables_dir, "topic_messages"), FILES_PER_BATCH), out,
                            out + "-checkpoint", trigger={"availableNow": True})
    jobs.run_until_caught_up([query])
    return spark.read.schema(schemas.LOG).parquet(out)


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with why its payload does not decode ('bad_utf8', 'bad_json', 'not_object') or NULL,
    and the decoded ``source`` member when it does."""
    decoded = ops.with_key(ops.with_decoded(read_log(spark, tables_dir)), "source")
    return decoded.select("message_id", "reason", F.when(F.col("reason").isNull(), F.col("source")).alias("source"))


def key_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each row that decodes: whether the object has a ``source`` member, and its value as the key."""
    keyed = ops.with_key(ops.decoded_only(read_log(spark, tables_dir)), "source")
    return keyed.select("message_id", "has_source", "source")


def tumble(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Every log row with its epoch-aligned publish-time window of ``seconds``; payloads are not read."""
    log = read_log(spark, tables_dir).select("message_id", "publish_time")
    return ops.with_window(log, seconds)


def count_per_key(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Messages per source and window over the whole log as a batch, nothing dropped as late."""
    return ops.count_per_key(ops.counted_messages(read_log(spark, tables_dir)), "source", seconds)


def group_by_key(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """The message ids of each source and window, in no set order."""
    return ops.group_by_key(ops.counted_messages(read_log(spark, tables_dir)), "source", seconds)


def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per source over the whole log with first and last publish time, to find hot sources."""
    return ops.key_totals(ops.counted_messages(read_log(spark, tables_dir)), "source")


def stamp_processing_time(spark: SparkSession, tables_dir: str, clock=FIXED_CLOCK) -> DataFrame:
    """Per-window source counts stamped with the processing clock in whole seconds (``clock=None`` for the
    wall clock), keeping only the stamp, source and count."""
    counts = count_per_key(spark, tables_dir)
    return counts.select(processing_clock(clock).alias("processing_time"), "source", "tweet_count")


def conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decodable row coerced to the raw post schema by field name, with the first field that cannot be
    typed in ``error``."""
    typed = ops.typed_posts(read_log(spark, tables_dir)).where(F.col("reason").isNull())
    return typed.select("message_id", *[f.name for f in schemas.RAW_POST.fields], "error")


def export_raw_batch(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted raw posts and rejected messages of a log read as a batch."""
    typed = ops.typed_posts(log)
    return ops.accepted_posts(typed), ops.rejected_messages(typed)


def export_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log into a new append-only post table and read its accepted side back: one row per message that
    decodes and types, repeats kept. The others are set aside in the same pass."""
    out = scratch_path(spark, "raw-posts")
    log = message_stream(spark, table_path(tables_dir, "topic_messages"), FILES_PER_BATCH)
    jobs.run_until_caught_up([jobs.start_post_table(log, out, out + "-checkpoint", trigger={"availableNow": True})])
    return sinks.read_posts(spark, out)


def export_raw_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine side of the raw export: every message that cannot become a raw post, with its reason."""
    return export_raw_batch(read_log(spark, tables_dir))[1]


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the accepted raw posts twice to a new table (created by the first append) and read it back,
    showing that appends neither deduplicate nor rewrite."""
    out = scratch_path(spark, "raw-append")
    sinks.append_table(export_raw_batch(read_log(spark, tables_dir))[0], out, schemas.RAW_POST)
    sinks.append_table(sinks.read_appended(spark, out, schemas.RAW_POST), out, schemas.RAW_POST)
    return sinks.read_appended(spark, out, schemas.RAW_POST)


def reject_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages of the raw export per publish hour and reason: rows, and distinct message ids."""
    rejects = export_raw_rejects(spark, tables_dir)
    return (rejects.groupBy(F.date_trunc("hour", "publish_time").alias("hour_start"), "reason")
            .agg(F.count(F.lit(1)).alias("rejected"), F.countDistinct("message_id").alias("messages")))


def current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean post table: one row per post in its latest edit, without redelivered or re-sent copies."""
    return ops.current_posts(ops.typed_posts(read_log(spark, tables_dir)))


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most used hashtags of each hour, with the change since the hour before."""
    return ops.trending(ops.hashtag_counts(read_log(spark, tables_dir)))


def traffic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minutes in which a source sends far more or fewer messages than in the 30 before: bursts, bots and outages."""
    return ops.unusual_counts(count_per_key(spark, tables_dir))


def keyword_companions(spark: SparkSession, tables_dir: str, keyword: str = "data") -> DataFrame:
    """The words that go with ``keyword`` in the current posts, and how much likelier they make it."""
    return ops.companions(current_posts(spark, tables_dir), keyword)


# What `tumble` returns, stated in SQL for DuckDB over the tables as views: each row with its 60-second window.
TUMBLE_SQL = """
WITH t AS (
    SELECT message_id, publish_time,
           epoch_us(publish_time) - ((epoch_us(publish_time) % 60000000) + 60000000) % 60000000 AS start_us
    FROM topic_messages
)
SELECT message_id, publish_time, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 60000000) AS window_end
FROM t
"""


def resent_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads the publisher sent more than once, under different message ids, with how many ids, how many
    log rows, and the first and last publish time. Each re-send is counted again by the windowed counts,
    so this measures how much they inflate them. Payloads are compared byte for byte; a very common payload
    is aggregated partially on every task before the shuffle."""
    log = read_log(spark, tables_dir)
    resends = (log.groupBy("value")
               .agg(F.countDistinct("message_id").alias("message_ids"), F.count(F.lit(1)).alias("rows"),
                    F.min("publish_time").alias("first_publish"), F.max("publish_time").alias("last_publish")))
    return resends.where(F.col("message_ids") > 1)
