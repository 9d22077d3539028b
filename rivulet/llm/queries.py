"""The text operators applied to whole tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, decontaminate, line_dedup, near_duplicates, ngram_model, pii, quality, sharding, toxicity, vector_search
from rivulet.llm.frames import text_of
from rivulet.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all vectors for every fiftieth vector id."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of three or more sentences or lines that an earlier place holds."""
    return line_dedup.line_dedup_report(read_table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts of the four basic kinds, their digest, and all spans."""
    found = pii.personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability by a model of four fifths of them, beside that of plain word counts."""
    docs = read_table(spark, tables_dir, "documents")
    scored = ngram_model.train_and_score(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def benchmark_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's share of benchmark words, which items they belong to, and whether it counts as contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_phrases(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        decontaminate.contaminated().alias("contaminated"), "spans")


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being good, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    found = quality.scored(docs, quality.train(docs, read_table(spark, tables_dir, "labels")))
    return found.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of a toxic label, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    lexicon = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    found = toxicity.scored(docs, lexicon)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of eight of nearly equal bytes, and its place there."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.crc32(text_of("text")).alias("text_crc32"), "text")
    return sharding.sharded(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                         F.lit(None).cast("int").alias("grown_shard"))
