"""Batch readers of the landed tables, always against a declared schema.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rivulet import schemas
from rivulet.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name``; with ``schema`` the declared columns are read and nothing is inferred."""
    configure(spark)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log: ``message_id, publish_time, arrival_batch, value``."""
    return read_table(spark, tables_dir, "topic_messages", schemas.LOG)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines: ``received_at, landed_file, value``."""
    return read_table(spark, tables_dir, "feed_responses", schemas.FEED)


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price bars in long form."""
    return read_table(spark, tables_dir, "daily_bars", schemas.BARS)


def read_staged_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged CSV objects: ``bucket, object_name, created_at, content``."""
    return read_table(spark, tables_dir, "staged_objects", schemas.STAGED)
