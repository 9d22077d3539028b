"""Jobs over landed feed lines: unwrapping, keyword filtering, cutting to six fields and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions.json import exact_text, payload_text
from rivulet.functions.posts import text_post_columns
from rivulet.operators import feed as ops
from rivulet.operators.messages import DOC, with_decoded
from rivulet.session import scratch_path
from rivulet.plans.counts import LATENESS_SECONDS, WINDOW_SECONDS
from rivulet.sources.sinks import land_keep_alive, read_posts
from rivulet.sources.tables import read_feed as read_lines
from rivulet.sources.tables import table_path
from rivulet.streaming import jobs
from rivulet.streaming.sources import feed_table_stream

# The keyword rule the feed is asked for, and an example several-word rule.
FEED_KEYWORD = "data"
TWO_WORD_RULE = "big data"
# Landed files taken at a time while a stream works through a backlog.
FILES_PER_BATCH = 1000
TEXT_FIELDS = ["id", "created_at", "edit_history_tweet_ids", "lang", "source", "text"]


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines read as a stream against the declared schema and landed unchanged, blank and broken
    lines included."""
    out = scratch_path(spark, "feed-lines")
    query = jobs.start_copy(feed_table_stream(spark, table_path(tables_dir, "feed_responses"), FILES_PER_BATCH), out,
                            out + "-checkpoint", trigger={"availableNow": True})
    jobs.run_until_caught_up([query])
    return spark.read.schema(schemas.FEED).parquet(out)


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines carrying a post, with the JSON text of the post under the envelope's ``data`` member."""
    return ops.unwrapped(read_lines(spark, tables_dir)).select("received_at", "landed_file", "data")


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post cut to its six fields, as text."""
    found = ops.with_text_fields(ops.posts(read_lines(spark, tables_dir)))
    return found.select("received_at", *TEXT_FIELDS)


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post encoded as UTF-8 JSON bytes of exactly its six fields, null fields kept."""
    found = ops.with_message(ops.posts(read_lines(spark, tables_dir)))
    return found.select("received_at", exact_text(ops.POST, ops.post_text(), "id").alias("id"), F.col("message").alias("value"))


def _keyword_posts(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    found = ops.matching(ops.posts(read_lines(spark, tables_dir)), rule)
    return found.select("received_at", *[exact_text(ops.POST, ops.post_text(), n).alias(n) for n in ("id", "text")])


def filter_keyword(spark: SparkSession, tables_dir: str, keyword: str = FEED_KEYWORD) -> DataFrame:
    """Posts whose text holds ``keyword`` as a whole word, ignoring case."""
    return _keyword_posts(spark, tables_dir, keyword)


def filter_all_keywords(spark: SparkSession, tables_dir: str, rule: str = TWO_WORD_RULE) -> DataFrame:
    """Posts whose text holds every word of ``rule``, each as a whole word, in any order."""
    return _keyword_posts(spark, tables_dir, rule)


def read_published(spark: SparkSession, log_path: str) -> DataFrame:
    """A published log read back: the six fields decoded from each message as text, the message bytes and
    the publish time."""
    log = with_decoded(spark.read.schema(schemas.PUBLISHED).parquet(log_path).where(F.col("value").isNotNull()))
    fields = text_post_columns(DOC, payload_text("value"))
    return log.select(*[fields[n].alias(n) for n in TEXT_FIELDS], "value", "publish_time")


def _publish(spark: SparkSession, tables_dir: str, rule: str | None, name: str) -> DataFrame:
    out = scratch_path(spark, name)
    query = jobs.start_publish(feed_table_stream(spark, table_path(tables_dir, "feed_responses"), FILES_PER_BATCH), out,
                               out + "-checkpoint", rule=rule, trigger={"availableNow": True})
    jobs.run_until_caught_up([query])
    return read_published(spark, out)


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one message per feed post, without a keyword filter, to a new log and read it back."""
    return _publish(spark, tables_dir, None, "published-log")


def ingest_feed(spark: SparkSession, tables_dir: str, keyword: str = FEED_KEYWORD) -> DataFrame:
    """Stream the landed feed, keep posts holding ``keyword``, cut them to six fields, publish each as a JSON
    message to a new log, and read the log back."""
    return _publish(spark, tables_dir, keyword, "ingested-log")


def feed_to_raw_table(spark: SparkSession, tables_dir: str, keyword: str = FEED_KEYWORD) -> DataFrame:
    """Stream the landed feed straight into a new raw post table: keyword filter, six fields, typing,
    append; posts that cannot be typed are quarantined."""
    out = scratch_path(spark, "feed-raw-posts")
    lines = feed_table_stream(spark, table_path(tables_dir, "feed_responses"), FILES_PER_BATCH)
    jobs.run_until_caught_up([jobs.start_feed_to_raw(lines, out, out + "-checkpoint", keyword, trigger={"availableNow": True})])
    return read_posts(spark, out)


def feed_to_tables(spark: SparkSession, tables_dir: str, keyword: str = FEED_KEYWORD, folder: str | None = None) -> DataFrame:
    """The whole post workload at once: landed feed lines holding ``keyword`` go through a message log into the post table
    and the windowed counts table, all in ``folder``. Returns the counts.

    Once the landed lines are through, the feed is quiet: an empty line, received when the last window has ended and no
    late message is accepted any more, closes the windows that are still open. A second call with the same folder goes on
    with what has landed since.
    """
    folder = folder or scratch_path(spark, "post-tables")
    quiet = f"{folder}/keep-alives"
    landed = read_lines(spark, tables_dir)
    land_keep_alive(landed.limit(0), quiet)  # the folder must exist before it is watched
    streams = [feed_table_stream(spark, path, FILES_PER_BATCH) for path in (table_path(tables_dir, "feed_responses"), quiet)]
    run = lambda: jobs.run_until_caught_up(jobs.start_post_tables(
        streams[0].unionByName(streams[1]), folder, keyword, WINDOW_SECONDS, LATENESS_SECONDS, {"availableNow": True}))
    run()
    end = F.max("received_at") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS + LATENESS_SECONDS))
    land_keep_alive(landed.agg(end.alias("received_at")), quiet)
    run()
    return spark.read.schema(schemas.COUNTS).parquet(f"{folder}/counts").drop("processing_time")


def feed_line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines received more than once — replays after a reconnect, retried uploads — with how many times,
    in how many landed files, and when first and last. Keep-alive and broken lines are included; a very
    common line is aggregated partially on every task before the shuffle."""
    lines = read_lines(spark, tables_dir)
    repeats = (lines.groupBy("value")
               .agg(F.count(F.lit(1)).alias("receipts"), F.countDistinct("landed_file").alias("files"),
                    F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")))
    return repeats.where(F.col("receipts") > 1)
