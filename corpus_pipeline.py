"""The corpus pipeline: from raw documents to token ids, one stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import bpe, decontaminate, line_dedup, near_duplicates, quality
from rivulet.llm.queries import WORD_VOCABULARY
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of three or more sentences or lines that an earlier place holds; documents without anything else go."""
    return line_dedup.remove_repeated_lines(docs, drop_emptied=True)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark phrases out of contaminated documents."""
    return decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left as token ids, with the text decoded from them."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), keep_text=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", decontaminated),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each one's result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
