"""Steps over landed feed lines: unwrap the response envelope, filter by keyword, cut to six fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import encode_object, is_object, member, member_text, parse_wrapped, single_value
from rivulet.functions.posts import POST_FIELDS, text_post_columns, typed_post_columns
from rivulet.functions.text import holds_all_words
from rivulet.operators.columns import evaluate_once
from rivulet.session import configure

POST = "_post"


def post_text(value: str = "value") -> Column:
    """The JSON text of a line's ``data`` member."""
    return F.from_json(value, "data string")["data"]


def with_post(feed: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_post``: the object under the ``data`` member when the line is one JSON object whose ``data``
    member is an object, else NULL (error notices, blank lines, ``data: null``, cut lines)."""
    configure(feed.sparkSession)
    wrapped = evaluate_once(feed, _wrapped=parse_wrapped(value))
    parsed = evaluate_once(wrapped, _line=single_value("_wrapped")).drop("_wrapped")
    data = member("_line", "data")
    found = evaluate_once(parsed, _found=F.when(is_object("_line") & is_object(data), data))
    return found.withColumnRenamed("_found", POST).drop("_line")


def posts(feed: DataFrame, value: str = "value") -> DataFrame:
    """Lines that carry a post, with the post in ``_post``."""
    return with_post(feed, value).where(F.col(POST).isNotNull())


def holds(rule: str) -> Column:
    """Whether the post's text holds every word of ``rule`` as a whole word, ignoring case."""
    return holds_all_words(member_text(POST, "text"), rule)


def matching(posts_df: DataFrame, rule: str) -> DataFrame:
    """Posts whose text holds every word of ``rule`` as a whole word, ignoring case."""
    return posts_df.where(holds(rule))


def unwrapped(feed: DataFrame, value: str = "value") -> DataFrame:
    """Lines with a post, with ``data`` the JSON text of the data member as it stands in the line (members in
    their original order)."""
    return posts(feed, value).withColumn("data", post_text(value))


def with_text_fields(posts_df: DataFrame, value: str = "value") -> DataFrame:
    """Add the six post fields as text, as the feed delivers them."""
    return posts_df.select("*", *[c.alias(n) for n, c in text_post_columns(POST, post_text(value)).items()])


def with_typed_fields(posts_df: DataFrame, value: str = "value") -> DataFrame:
    """Add the six post fields typed to the raw post schema, and the typing ``error``."""
    return posts_df.select("*", *[c.alias(n) for n, c in typed_post_columns(POST, post_text(value)).items()])


def with_message(posts_df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``message``: UTF-8 JSON bytes of the post cut to exactly its six fields, nulls kept."""
    return posts_df.withColumn("message", encode_object(POST, post_text(value), POST_FIELDS))
