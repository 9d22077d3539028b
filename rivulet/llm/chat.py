"""Chat formatting: reply trees to training conversations.

Messages form trees: each names the message it replies to. ``best_paths`` lists every path from a root to a leaf and
ranks the paths of a conversation by score; ``format_paths`` writes one path as one conversation text, with the spans
a model is trained on; ``parse`` reads such a text back.

The template writes a turn as ``### role: text </turn>`` and a line break. A backslash before any of ``\\ # < :``
marks the character as text, so no text or role can hold a control string, and removing those backslashes gives back
the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.frames import staged, text_of

TURN_END = " </turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#<:])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\#<:])", "$1")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Turns without reply links as messages: each row answers the row before it.

    ``turns`` holds ``conv_id, turn, role, text``. Rows are ordered by turn, then role and text (NULL first), so
    repeated turns follow one another. A message's score is 0.
    """
    order = F.array_sort(F.collect_list(F.struct("turn", F.col("role"), F.col("text"))))
    rows = (turns.groupBy("conv_id").agg(order.alias("rows"))
            .select("conv_id", F.posexplode("rows").alias("n", "row")))
    return rows.select("conv_id", F.col("n").cast("bigint").alias("message_id"),
                       F.when(F.col("n") > 0, F.col("n").cast("bigint") - 1).alias("parent_id"),
                       F.col("row.role").alias("role"), F.col("row.text").alias("text"), F.lit(0.0).alias("score"))


def in_conversation(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``conv_id`` and ``key``. Messages without a conversation id form one conversation."""
    right = right.withColumnsRenamed({"conv_id": "_conv_id", key: "_key"})
    return left.join(right, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col(key) == F.col("_key")), how).drop("_conv_id", "_key")


def paths(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: ``conv_id, leaf_id, message_id, up`` (steps above the leaf).

    Self-joins double the reach each time: round k holds each message's 2^k-th ancestor and extends every path by as
    many messages, so a reply chain of n turns takes log2(n) rounds. Only ids take part. A reply to a message that
    isn't there starts a path of its own; messages that answer each other in a ring have no leaf and are left out.
    """
    ids = messages.select("conv_id", "message_id", "parent_id").distinct()
    known = ids.select("conv_id", F.col("message_id").alias("parent_id"))
    jumps = in_conversation(ids, known, "parent_id").select("conv_id", "message_id", F.col("parent_id").alias("above"))
    jumps = staged(jumps, "message_id")
    answered = jumps.select("conv_id", F.col("above").alias("message_id")).distinct()
    found = (in_conversation(ids.select("conv_id", "message_id").distinct(), answered, "message_id", "left_anti")
             .select("conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("bigint").alias("up")))
    found, reach = staged(found, "message_id"), 1
    while True:
        further = staged(in_conversation(found, jumps, "message_id")
                         .select("conv_id", "leaf_id", F.col("above").alias("message_id"),
                                 (F.col("up") + reach).alias("up")), "message_id")
        if further.isEmpty():
            return found
        found, reach = found.unionByName(further), reach * 2
        nearer = jumps.withColumnRenamed("above", "middle")
        beyond = jumps.select("conv_id", F.col("message_id").alias("middle"), "above")
        jumps = staged(in_conversation(nearer, beyond, "middle").select("conv_id", "message_id", "above"), "message_id")


def best_paths(messages: DataFrame) -> DataFrame:
    """Each root-to-leaf path with its messages in order, and its ``rank`` in the conversation.

    The path whose messages have the highest mean score is first; ties go to the smaller leaf id. NULL scores count 0.
    """
    turns = messages.select("conv_id", "message_id", "role", "text", "score")
    rows = in_conversation(paths(messages), turns, "message_id")
    whole = rows.groupBy("conv_id", "leaf_id").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("score"),
        F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), text_of("role").alias("role"),
                                             text_of("text").alias("text")))).alias("turns"))
    from pyspark.sql import Window
    order = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id")
    return whole.withColumn("rank", F.row_number().over(order))


def format_paths(paths: DataFrame) -> DataFrame:
    """Add ``formatted``, the conversation in the template, and ``loss_spans``, where the assistant's texts lie in it
    (code points, end exclusive)."""
    head = lambda t: F.concat(F.lit("### "), escape(t["role"]), F.lit(": "))
    pieces = paths.withColumn("pieces", F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("loss"))))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(state, piece):
        begin = state["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        spans = F.when(piece["loss"], F.array_append(state["spans"], F.struct(begin.alias("start"), end.alias("end"))))
        return F.struct((end + len(TURN_END)).alias("at"), F.coalesce(spans, state["spans"]).alias("spans"))

    return (pieces.withColumn("formatted", text)
            .withColumn("loss_spans", F.aggregate("pieces", start, step, lambda s: s["spans"])).drop("pieces"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    turns = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    part = lambda t, n: unescape(F.regexp_extract(t, r"(?s)\A### ((?:[^\\:]|\\.)*): (.*)\z", n))
    return F.transform(turns, lambda t: F.struct(part(t, 1).alias("role"), part(t, 2).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and return what reads back from the text, as counts and digests."""
    chats = format_paths(best_paths(linear_replies(turns)))
    read = chats.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
