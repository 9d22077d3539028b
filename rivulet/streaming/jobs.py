"""Long-running jobs. Each ``start_*`` function starts checkpointed streaming queries and returns them.

Sinks are Parquet file sinks: each micro-batch commits once through the sink's log, so a restart from the
checkpoint neither loses nor repeats rows. ``start_post_table`` writes accepted and rejected messages to one table, split
by folder, and reads each payload once. The other jobs put rejected input into a table of its own, by a second query over
the same source with its own checkpoint; the two together see every input row once. Under the default error policy 'fail'
a bad input row stops the query instead.

A message without a value is a heartbeat: it says that nothing older than its publish time will follow. Heartbeats move
the watermark, so that windows close when traffic stops, and leave no other trace. The publisher makes them of the empty
lines by which a feed shows that it is still there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet import schemas
from rivulet.functions.time import processing_clock
from rivulet.operators import feed as feed_ops
from rivulet.operators.messages import accepted_posts, rejected_messages, typed_posts, with_decoded, with_key
from rivulet.sources import sinks
from rivulet.streaming.sources import published_stream

FAIL = "fail"
QUARANTINE = "quarantine"
SEVERAL_STATEFUL_STEPS = "spark.sql.streaming.statefulOperator.allowMultiple"


def _check_policy(on_error: str, rejects_path: str | None) -> None:
    if on_error not in (FAIL, QUARANTINE):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    if on_error == QUARANTINE and not rejects_path:
        raise ValueError("the quarantine policy needs a rejects_path")


def fail_on(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Stop the query at the first row where ``bad`` holds. The check is a filter, so pruning the columns
    it reads cannot remove it."""
    return df.where(F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def _sink(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append", trigger: dict | None = None,
          partition: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if partition:
        writer = writer.partitionBy(partition)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def start_export_raw(messages: DataFrame, table_path: str, checkpoint: str, on_error: str = FAIL,
                     rejects_path: str | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Decode every message of the stream ``messages`` and append it, typed to the raw post schema, to the
    table at ``table_path`` (created on the first commit).

    Under 'quarantine' the messages that cannot become raw posts go, with their reason, to ``rejects_path``.
    """
    _check_policy(on_error, rejects_path)
    typed = typed_posts(messages.where(F.col("value").isNotNull()))
    queries = []
    if on_error == FAIL:
        typed = fail_on(typed, F.col("reason").isNotNull() | F.col("error").isNotNull(),
                        "message cannot become a raw post")
    else:
        queries.append(_sink(rejected_messages(typed), rejects_path, checkpoint.rstrip("/") + "/rejects",
                             trigger=trigger))
    queries.insert(0, _sink(accepted_posts(typed), table_path, checkpoint.rstrip("/") + "/accepted",
                            trigger=trigger))
    return queries


def _start_split(typed: DataFrame, rejected: Column, about: list[str], path: str, checkpoint: str,
                 trigger: dict | None) -> StreamingQuery:
    """Write typed posts to one table split by ``outcome``; rejected rows keep the columns ``about``."""
    outcome = F.when(rejected.isNull(), F.lit(sinks.ACCEPTED)).otherwise(F.lit(sinks.REJECTED))
    kept = [F.when(rejected.isNotNull(), F.col(c)).alias(c) for c in about]
    rows = typed.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RAW_POST.fields], *kept,
                        rejected.alias("reason"), outcome.alias("outcome"))
    return _sink(rows, path, checkpoint.rstrip("/") + "/posts", trigger=trigger, partition="outcome")


def start_post_table(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Type every message once and append it to the post table at ``path``: raw posts under ``outcome=accepted``, the
    others with their payload and reason under ``outcome=rejected``. ``rivulet.sources.sinks`` reads either side."""
    typed = typed_posts(messages.where(F.col("value").isNotNull()))
    return _start_split(typed, F.coalesce("reason", "error"), ["message_id", "publish_time", "arrival_batch", "value"],
                        path, checkpoint, trigger)


def start_windowed_counts(messages: DataFrame, table_path: str, checkpoint: str, seconds: int = 60,
                          lateness_seconds: int = 5, key: str = "source", count: str = "tweet_count",
                          on_error: str = FAIL, rejects_path: str | None = None, with_bounds: bool = True,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Count messages per ``key`` in tumbling windows of ``seconds`` on publish time and append each window
    once, when the watermark (greatest publish time seen, minus ``lateness_seconds``) passes its end.

    Rows of a window whose end is at or below the watermark are dropped. ``with_bounds=False`` writes the
    original three columns ``processing_time, <key>, <count>``.
    """
    _check_policy(on_error, rejects_path)
    keyed = with_key(with_decoded(messages), key)
    bad = F.col("value").isNotNull() & (F.col("reason").isNotNull() | ~F.col(f"has_{key}"))
    queries = []
    if on_error == FAIL:
        keyed = fail_on(keyed, bad, f"message does not decode or has no {key}")
    else:
        rejected = keyed.where(bad).select("message_id", "publish_time", "arrival_batch", "value",
                                           F.coalesce("reason", F.lit(f"no_{key}")).alias("reason"))
        queries.append(_sink(rejected, rejects_path, checkpoint.rstrip("/") + "/rejects", trigger=trigger))
    # Heartbeats stay in until they have moved the watermark, and are then groups without a counted message.
    counted = keyed.where(~bad).select("publish_time", key, F.col("value").isNotNull().alias("is_message"))
    windows = (counted.withWatermark("publish_time", f"{lateness_seconds} seconds")
               .groupBy(F.window("publish_time", f"{seconds} seconds"), key)
               .agg(F.count_if("is_message").alias(count)).where(F.col(count) > 0))
    stamped = windows.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                             key, F.col(count), processing_clock().alias("processing_time"))
    if not with_bounds:
        stamped = stamped.select("processing_time", key, count)
    # With several stateful steps allowed, Spark drops late rows by the watermark before the last batch's, and a job that
    # works through a backlog would count rows it must drop. The query keeps the setting it starts with.
    conf = messages.sparkSession.conf
    before = conf.get(SEVERAL_STATEFUL_STEPS, "true")
    conf.set(SEVERAL_STATEFUL_STEPS, "false")
    try:
        queries.insert(0, _sink(stamped, table_path, checkpoint.rstrip("/") + "/counts", trigger=trigger))
    finally:
        conf.set(SEVERAL_STATEFUL_STEPS, before)
    return queries


def feed_messages(lines: DataFrame, rule: str | None) -> DataFrame:
    """Lines carrying a post (matching ``rule`` when given) with the six-field JSON ``message``, and blank lines, which are
    the feed's signs of life, as heartbeats: with a NULL one."""
    found = feed_ops.with_post(lines)
    wanted = F.col(feed_ops.POST).isNotNull()
    if rule is not None:
        wanted = wanted & feed_ops.holds(rule)
    found = found.where(wanted | (F.trim("value") == ""))
    return feed_ops.with_message(found).withColumn("message", F.when(F.col(feed_ops.POST).isNotNull(), F.col("message")))


def start_publish(lines: DataFrame, log_path: str, checkpoint: str, rule: str | None = None,
                  stamp: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish one JSON message per feed post (only posts matching ``rule`` when given) to the message log at
    ``log_path``, each stamped with the time its micro-batch was accepted, or with the time in column ``stamp``."""
    messages = feed_messages(lines, rule)
    time = F.current_timestamp() if stamp is None else F.col(stamp)
    published = messages.select(time.alias("publish_time"), F.col("message").alias("value"))
    return _sink(published, log_path, checkpoint.rstrip("/") + "/publish", trigger=trigger)


def start_feed_to_raw(lines: DataFrame, path: str, checkpoint: str, rule: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Take feed posts matching ``rule`` straight to a post table, in the layout of ``start_post_table``; posts with a
    field that cannot be typed are its rejected side, with their line."""
    typed = feed_ops.with_typed_fields(feed_ops.matching(feed_ops.posts(lines), rule))
    return _start_split(typed, F.col("error"), ["received_at", "landed_file", "value"], path, checkpoint, trigger)


def start_post_tables(lines: DataFrame, folder: str, rule: str, seconds: int = 60, lateness_seconds: int = 5,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """The whole post workload: publish feed posts matching ``rule`` to the log ``folder/log``, and append that log's
    messages to the post table ``folder/posts`` and their counts per source and window to ``folder/counts``.

    Messages are stamped with the time their line was received. With ``trigger={'availableNow': True}`` everything that has
    landed passes through before the queries end, and the next start goes on from there.
    """
    checkpoints = f"{folder}/checkpoints"
    publish = start_publish(lines, f"{folder}/log", checkpoints, rule, stamp="received_at", trigger=trigger)
    if trigger:
        run_until_caught_up([publish])  # the log is complete before it is read
    log = published_stream(lines.sparkSession, f"{folder}/log")
    posts = start_post_table(log, f"{folder}/posts", checkpoints, trigger=trigger)
    return [publish, posts, *start_windowed_counts(log, f"{folder}/counts", checkpoints, seconds, lateness_seconds, trigger=trigger)]


def start_copy(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land a stream unchanged in a Parquet folder."""
    return _sink(stream, path, checkpoint.rstrip("/") + "/copy", trigger=trigger)


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``trigger={'availableNow': True}`` to finish, raising their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))

