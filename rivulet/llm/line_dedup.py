"""Passage deduplication: repeated passages of three or more sentences or lines stay only where they come first.

A text is cut into units, which end at line breaks and at sentence ends inside lines. Every three consecutive units are
hashed as one window, and so are one or two that hold fifty words by themselves. A window that occurs more than once
stays where it comes first, by document id and position; the units that its later occurrences cover are removed. A
removed unit always has an equal one earlier, so no content disappears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.frames import staged, text_of, with_text
from rivulet.operators.columns import evaluate_once

WINDOW = 3
LONG = 50  # words that make a passage of fewer units
CLOSING = "\"'”’»)\\]」』"
# Initials, numbered points and abbreviations with inner stops ("J. R.", "1.", "e.g.") end no sentence.
SENTENCE_END = (rf"[.!?…。！？](?:(?<=[^\s.]{{2}}[.!?…])[.!?…]{{0,2}}[{CLOSING}]{{0,2}}\s++(?=\S)"
                rf"|(?<=[。！？])[{CLOSING}]{{0,2}}\s*+(?=[^\s{CLOSING}]))")


def units(text: Column) -> Column:
    """The units of a text in order: ``line`` (0-based) and ``text``, with the blanks that follow it in the line."""
    sentences = lambda line: F.split(F.regexp_replace(line, SENTENCE_END, "$0\n"), "\n", -1)  # a line holds no other break
    return F.flatten(F.transform(F.split(text, "\n", -1), lambda line, n: F.transform(
        sentences(line), lambda unit: F.struct(n.alias("line"), unit.alias("text")))))


def repeated_units(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The units to remove: ``doc_id, text_hash, units`` with 0-based numbers, one row per document that loses any.

    Rows alike in id and text count as one document. Blanks at the end of a unit make no difference, and windows of
    blank units alone don't count. Texts are read once; what follows works on the hashes of their units.
    """
    text = F.transform(units(text_of("text"))["text"], lambda u: F.rtrim(u, F.lit(" \t\r")))
    read = F.transform(text, lambda u: F.struct(F.xxhash64(u).alias("hash"), F.size(F.split(F.trim(u), r"\s+")).alias("words")))
    texts = docs.select("doc_id", F.xxhash64(text_of("text")).alias("text_hash"), read.alias("read"))
    texts = staged(texts.select("doc_id", "text_hash", F.col("read.hash").alias("unit"), F.col("read.words").alias("words")))

    def hashed(i: Column, size: int) -> Column:
        words = sum((F.get("words", i + k) for k in range(size)), F.lit(0))
        counts = F.exists(F.slice("unit", i + 1, size), lambda u: u != F.xxhash64(F.lit(""))) if size == window else words >= LONG
        return F.when((i + size <= F.size("unit")) & counts,
                      F.struct(i.alias("unit"), F.lit(size).alias("size"), F.xxhash64(F.slice("unit", i + 1, size)).alias("window")))

    windows = F.flatten(F.transform(F.sequence(F.lit(0), F.size("unit") - 1),
                                    lambda i: F.array_compact(F.array(*[hashed(i, n + 1) for n in range(window)]))))
    found = texts.select("doc_id", "text_hash", F.inline(windows))
    place = F.struct("doc_id", "text_hash", "unit")
    first = (found.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("window", "first"))
    later = found.join(staged(first, "window"), "window").where(place != F.col("first"))
    covered = F.explode(F.sequence("unit", F.col("unit") + F.col("size") - 1)).alias("unit")
    return (later.select("doc_id", "text_hash", covered)
            .groupBy("doc_id", "text_hash").agg(F.collect_set("unit").alias("units")))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW, drop_emptied: bool = False) -> DataFrame:
    """``docs`` with the units of ``repeated_units`` taken out of their texts, and all columns kept.

    A line goes when all of its units do; otherwise it keeps its line break. A NULL text stays NULL. A document made of
    repeated passages only keeps an empty text, or goes if ``drop_emptied``; one that was empty before stays. Ids that are
    NULL count as one.
    """
    gone = repeated_units(docs, window).select(F.struct("doc_id", "text_hash").alias("_of"), F.col("units").alias("_gone"))
    gone = gone.hint("shuffle_hash")  # the texts then pass by without being sorted
    joined = docs.join(gone, F.struct(docs["doc_id"], F.xxhash64(text_of(docs["text"]))).eqNullSafe(F.col("_of")), "left")
    cut = joined.withColumn("_units", F.when(F.col("_gone").isNotNull(), units(F.col("text"))))
    cut = cut.withColumn("_kept", F.array_except(F.sequence(F.lit(0), F.size("_units") - 1), F.col("_gone")))

    def piece(at: Column, n: Column) -> Column:
        unit, following = F.get("_units", at), F.get("_units", F.get("_kept", n + 1))["line"]
        shortened = F.get("_units", at + 1)["line"] == unit["line"]  # what followed in the line is gone
        end = F.when(shortened, F.rtrim(unit["text"])).otherwise(unit["text"])
        return (F.when(following == unit["line"], unit["text"]).when(following.isNull(), end)
                .otherwise(F.concat(end, F.lit("\n"))))

    text = F.array_join(F.transform("_kept", piece), "")
    left = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text)
    if drop_emptied:  # the texts are put together once, not again for the filter
        cut = evaluate_once(cut, _left=left)
        cut, left = cut.where(F.col("_gone").isNull() | F.col("_left").rlike(r"\S")), F.col("_left")
    return with_text(cut, left).select(*docs.columns)


def line_dedup_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, how many lines it had and has, and the text that stays."""
    before = docs.select("doc_id", "text")
    after = remove_repeated_lines(before.withColumn("n_lines", F.size(F.split(text_of("text"), "\n", -1))), window)
    left = F.when(text_of("text") == "", 0).otherwise(F.size(F.split("text", "\n", -1)))
    return after.select("doc_id", F.col("n_lines").cast("bigint").alias("n_lines"), left.cast("bigint").alias("n_kept"),
                        F.sha2(text_of("text"), 256).alias("text_sha256"), "text")
