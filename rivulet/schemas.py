"""Declared schemas of every table the jobs read or write. Nothing is ever inferred."""

from pyspark.sql import types as T

# The message log as a consumer receives it: broker id, publish time, delivery batch, payload bytes.
LOG = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("arrival_batch", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# Messages written by our own publisher: payload bytes stamped with the time the log accepted them.
PUBLISHED = T.StructType([
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Lines landed by the keyword-feed collector.
FEED = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("landed_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Daily price bars in long form, one row per fetched (date, ticker).
BARS = T.StructType([
    T.StructField("bar_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Every version of each price, with its time of validity and up to which fetch the table has taken bars in.
PRICE_HISTORY = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("taken_until", T.TimestampType()),
])

# CSV objects staged by earlier snapshot runs, one object per bucket.
STAGED = T.StructType([
    T.StructField("bucket", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

# The append-only raw post table.
RAW_POST = T.StructType([
    T.StructField("created_at", T.TimestampType()),
    T.StructField("edit_history_tweet_ids", T.ArrayType(T.LongType())),
    T.StructField("id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Windowed counts with their window bounds.
COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("tweet_count", T.LongType()),
    T.StructField("processing_time", T.TimestampType()),
])

# The original three-column counts table, without window bounds.
LEGACY_COUNTS = T.StructType([
    T.StructField("processing_time", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("tweet_count", T.LongType()),
])


def price_table(tickers) -> T.StructType:
    """The wide price snapshot: ``Date`` then one DOUBLE per ticker in alphabetical order."""
    return T.StructType([T.StructField("Date", T.DateType())]
                        + [T.StructField(t, T.DoubleType()) for t in sorted(tickers)])
