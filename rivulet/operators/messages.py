"""Steps over the message log: decoding, keying, windows and per-key aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.json import (BAD_JSON, BAD_UTF8, NOT_OBJECT, exact_text, has_member, member, member_text, parse_wrapped,
                                   payload_text, single_value, starts_an_object)
from rivulet.functions.posts import typed_post_columns
from rivulet.functions.text import hashtags, words
from rivulet.functions.time import window_end, window_start
from rivulet.operators.columns import evaluate_once
from rivulet.operators.joins import materialize
from rivulet.schemas import RAW_POST
from rivulet.session import configure

DOC = "_doc"


def with_decoded(log: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (why the payload does not decode, or NULL) and ``_doc`` (the decoded object).

    The payload is parsed once per row, however many later steps read the decoded object. The session is
    configured first, so that a repeated key keeps its last value.
    """
    configure(log.sparkSession)
    text = payload_text(value)
    wrapped = evaluate_once(log, _utf8=F.is_valid_utf8(text), _wrapped=parse_wrapped(text))
    parsed = evaluate_once(wrapped, _parsed=single_value("_wrapped")).drop("_wrapped")
    checked = parsed.withColumn("_object", starts_an_object(text))
    reason = (F.when(F.col(value).isNull(), F.lit(BAD_JSON))
              .when(~F.col("_utf8"), F.lit(BAD_UTF8))
              .when(F.col("_parsed").isNull(), F.lit(BAD_JSON))
              .when(~F.col("_object"), F.lit(NOT_OBJECT)))
    return (checked.withColumn("reason", reason)
            .withColumn(DOC, F.when(F.col("reason").isNull(), F.col("_parsed")))
            .drop("_utf8", "_parsed", "_object"))


def decoded_only(log: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose payload decodes, with the decoded object in ``_doc``."""
    return with_decoded(log, value).where(F.col("reason").isNull()).drop("reason")


def with_key(decoded: DataFrame, key: str = "source", out: str | None = None) -> DataFrame:
    """Add ``has_<key>`` and the key (named ``out``, default ``key``) taken from the decoded object: a string
    exactly as given, another value as its JSON text, NULL for JSON null or when absent."""
    out = out or key
    return (decoded.withColumn(f"has_{key}", has_member(DOC, key))
            .withColumn(out, exact_text(DOC, payload_text("value"), key)))


def counted_messages(log: DataFrame, key: str = "source") -> DataFrame:
    """Log rows that decode and have a ``key`` member, with the key as a column; the rows every windowed
    count counts."""
    keyed = with_key(decoded_only(log), key)
    return keyed.where(F.col(f"has_{key}")).drop(DOC, f"has_{key}")


def with_window(df: DataFrame, seconds: int = 60, time: str = "publish_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned ``seconds`` window holding ``time``."""
    start = window_start(time, seconds)
    return df.withColumn("window_start", start).withColumn("window_end", window_end("window_start", seconds))


def count_per_key(counted: DataFrame, key: str = "source", seconds: int = 60,
                  out: str = "tweet_count") -> DataFrame:
    """Messages per key and window over the whole input; empty groups give no row.

    The count is partial on each task before the exchange, so a hot key costs one partial row per task.
    """
    windowed = with_window(counted.select(key, "publish_time"), seconds)
    return (windowed.groupBy("window_start", "window_end", key)
            .agg(F.count(F.lit(1)).alias(out)))


def group_by_key(counted: DataFrame, key: str = "source", seconds: int = 60) -> DataFrame:
    """The message ids of each key and window, in no set order."""
    windowed = with_window(counted.select(key, "publish_time", "message_id"), seconds)
    return (windowed.groupBy("window_start", "window_end", key)
            .agg(F.collect_list("message_id").alias("message_ids")))


def key_totals(counted: DataFrame, key: str = "source") -> DataFrame:
    """Messages per key over the whole input, with the first and last publish time."""
    return (counted.groupBy(key)
            .agg(F.count(F.lit(1)).alias("tweet_count"),
                 F.min("publish_time").alias("first_publish"),
                 F.max("publish_time").alias("last_publish")))


def typed_posts(log: DataFrame, value: str = "value") -> DataFrame:
    """Every log row with its decode ``reason`` and, when it decodes, its raw-post columns and typing
    ``error``."""
    decoded = with_decoded(log, value)
    typed = typed_post_columns(DOC, payload_text(value))
    return decoded.select("*", *[c.alias(n) for n, c in typed.items()]).drop(DOC)


def accepted_posts(typed: DataFrame) -> DataFrame:
    """Rows that decode and type cleanly, as raw-post rows."""
    ok = typed.where(F.col("reason").isNull() & F.col("error").isNull())
    return ok.select(*[F.col(f.name).cast(f.dataType) for f in RAW_POST.fields])


def current_posts(typed: DataFrame) -> DataFrame:
    """One row per post in its latest version, from ``typed_posts`` of a whole log.

    All versions of a post share ``post_id``, the first id of their edit history, or their own id without one. The version
    with the greatest id is kept; its copies differ only in publish time and message id. Rows without an id are left out.
    Each task keeps one version per post before anything is shuffled.
    """
    fields = [f.name for f in RAW_POST.fields]
    known = typed.where(F.col("reason").isNull() & F.col("error").isNull() & F.col("id").isNotNull())
    post_id = F.coalesce(F.get("edit_history_tweet_ids", F.lit(0)), F.col("id"))
    latest = known.groupBy(post_id.alias("post_id")).agg(
        F.max_by(F.struct(*fields), F.struct("id", "publish_time", "message_id")).alias("post"))
    return latest.select("post_id", "post.*")


def hashtag_counts(log: DataFrame) -> DataFrame:
    """Messages per hour of publish time and hashtag: ``hour_start, hashtag, post_count``. A message counts once for each
    hashtag, however often it was delivered; only payloads with a string in ``text`` take part."""
    decoded = decoded_only(log)
    text = F.when(F.schema_of_variant(member(DOC, "text")) == F.lit("STRING"), member_text(DOC, "text"))
    tags = decoded.select(F.date_trunc("hour", "publish_time").alias("hour_start"), "message_id", F.explode(hashtags(text)).alias("hashtag"))
    return tags.groupBy("hour_start", "hashtag").agg(F.count_distinct("message_id").alias("post_count"))


def trending(counts: DataFrame, places: int = 20) -> DataFrame:
    """The ``places`` most used hashtags of each hour, ranked, with the change since the hour before. Ties go to the
    hashtag that comes first in code point order."""
    earlier = Window.partitionBy("hashtag").orderBy("hour_start")
    follows = F.lag("hour_start").over(earlier) == F.col("hour_start") - F.expr("INTERVAL 1 HOUR")
    before = F.when(follows, F.lag("post_count").over(earlier)).otherwise(0)
    order = Window.partitionBy("hour_start").orderBy(F.desc("post_count"), "hashtag")
    ranked = counts.withColumn("change", F.col("post_count") - before).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= places).select("hour_start", "rank", "hashtag", "post_count", "change")


def unusual_counts(counts: DataFrame, key: str = "source", seconds: int = 60, before: int = 30, limit: float = 3.0) -> DataFrame:
    """Windows in which a key has far more or fewer messages than in the ``before`` windows just before.

    ``counts`` is what ``count_per_key`` gives. A key's windows run without gaps from its first to the last of any key, and
    those without messages count 0. ``score`` is the distance from the mean in standard deviations of at least 1; rows
    beyond ``limit`` on either side are returned. A gap is filled for ``before`` windows only: later ones have nothing but
    zeros before them and can't be unusual, so rare keys cost little.
    """
    counts = materialize(counts.select(key, F.expr(f"unix_seconds(window_start) div {seconds}").alias("at"), "tweet_count"))
    end = counts.agg(F.max("at")).first()[0]
    by_time = Window.partitionBy(key).orderBy("at")
    gap_end = F.least(F.coalesce(F.lead("at").over(by_time) - 1, F.lit(end)), F.col("at") + before)
    first = F.min("at").over(Window.partitionBy(key))
    spans = counts.select(key, "at", "tweet_count", gap_end.alias("gap_end"), first.alias("first"))
    filled = (spans.withColumn("window", F.explode(F.sequence("at", "gap_end")))
              .withColumn("tweet_count", F.when(F.col("window") == F.col("at"), F.col("tweet_count")).otherwise(0)))
    recent = Window.partitionBy(key).orderBy("window").rangeBetween(-before, -1)
    total, squares = F.sum("tweet_count").over(recent), F.sum(F.col("tweet_count") * F.col("tweet_count")).over(recent)
    known = filled.withColumns({"total": total, "squares": squares}).where(F.col("window") - F.col("first") >= before)
    total, squares = F.coalesce("total", F.lit(0)), F.coalesce("squares", F.lit(0))
    spread = F.greatest(F.sqrt((before * squares - total * total) / (before * (before - 1))), F.lit(1.0))
    start = F.timestamp_seconds(F.col("window") * seconds)
    scored = known.select(start.alias("window_start"), window_end(start, seconds).alias("window_end"), key, "tweet_count",
                          (total / before).alias("expected"), ((F.col("tweet_count") - total / before) / spread).alias("score"))
    return scored.where(F.abs("score") > limit)


def companions(posts: DataFrame, keyword: str, least: int = 5) -> DataFrame:
    """The words that at least ``least`` posts hold together with ``keyword``: ``word, with_keyword, post_count, lift``.

    ``lift`` is how much likelier a post holds the keyword if it holds the word. A post counts once for a word, and posts
    without text don't count. All posts are counted in the same pass, under a word that is NULL.
    """
    keyword = keyword.lower()
    held = evaluate_once(posts.where(F.col("text").isNotNull()).select("text"), _words=words("text"))
    counts = materialize(
        held.select(F.array_contains("_words", keyword).alias("matches"), F.explode(F.array_append("_words", F.lit(None).cast("string"))).alias("word"))
        .groupBy("word").agg(F.count_if("matches").alias("with_keyword"), F.count("*").alias("post_count")))
    every = counts.where(F.col("word").isNull()).first()
    share = every["with_keyword"] / every["post_count"] if every else 0.0
    found = counts.where((F.col("word") != keyword) & (F.col("with_keyword") >= least))
    return found.withColumn("lift", F.col("with_keyword") / F.col("post_count") / F.lit(share))


def rejected_messages(typed: DataFrame) -> DataFrame:
    """Rows that do not become raw posts, with the first reason: a decode reason, else the typing error."""
    bad = typed.where(F.col("reason").isNotNull() | F.col("error").isNotNull())
    return bad.select("message_id", "publish_time", "arrival_batch", "value",
                      F.coalesce("reason", "error").alias("reason"))
