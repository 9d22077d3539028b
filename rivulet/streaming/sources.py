"""Streaming readers of the message log and of landed feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet import schemas
from rivulet.session import configure


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    """A stream over the files under folder ``path`` (subfolders included); a single file is watched through
    its folder and name."""
    configure(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stripped = path.rstrip("/")
    if not _is_directory(spark, stripped) and "/" in stripped:
        folder, name = stripped.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.option("recursiveFileLookup", "true").load(stripped)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as an unbounded stream of ``message_id, publish_time, arrival_batch, value``.

    New log files dropped into the folder are picked up by the running query; with
    ``max_files_per_trigger=1`` and one file per delivery batch, each micro-batch is one delivery batch.
    """
    return _file_stream(spark, path, schemas.LOG, "parquet", max_files_per_trigger)


def published_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log written by ``rivulet.streaming.jobs.start_publish``, in the shape of the message log.

    Our file log keeps ``publish_time, value`` only; it assigns no broker ids or delivery batches, so
    ``message_id`` and ``arrival_batch`` are NULL.
    """
    stream = _file_stream(spark, path, schemas.PUBLISHED, "parquet", max_files_per_trigger)
    return stream.select(F.lit(None).cast("bigint").alias("message_id"), "publish_time",
                         F.lit(None).cast("bigint").alias("arrival_batch"), "value")


def feed_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed lines kept as a table of ``received_at, landed_file, value``."""
    return _file_stream(spark, path, schemas.FEED, "parquet", max_files_per_trigger)


def feed_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON-lines files, one row per line, kept verbatim (blank and broken lines included); the
    landing time of a line is its file's modification time."""
    configure(spark)
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(path)
    return lines.select(F.col("_metadata.file_modification_time").alias("received_at"),
                        F.col("_metadata.file_path").alias("landed_file"), "value")
