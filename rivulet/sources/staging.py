"""Staging areas: a folder for each run's staged object, made before its load and removed after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StagingAreas:
    """Staging areas as folders of ``root``, on any file system that Hadoop supports. ``root`` must not exist before the
    first object is staged, so that everything in it belongs to these areas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def stage(self, objects: DataFrame, name: str, content: str) -> None:
        """Put each object's text into an area of its own, in parallel."""
        (objects.select(F.col(name).alias("bucket"), F.coalesce(content, F.lit("")).alias("value"))
         .write.mode("errorifexists").partitionBy("bucket").text(self.root))

    def _files(self, path: str) -> DataFrame:
        """The staged texts, each with its ``area``."""
        lines = self.spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        return lines.select(F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("area"), "value")

    def read(self, area: str | None = None) -> DataFrame:
        """The staged objects, or that of one ``area``: ``bucket, content, area``. Writing had ended each text with a line
        break, which is taken off."""
        path = self.root if area is None else self._path(area).toString()
        name = F.replace(F.regexp_extract("area", "/bucket=([^/]*)$", 1), F.lit("+"), F.lit("%252B"))
        name = F.url_decode(F.url_decode(name))  # escaped once as a folder's name, and again in its URI
        return self._files(path).select(name.alias("bucket"), F.expr("left(value, length(value) - 1)").alias("content"), "area")

    def _path(self, area: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(area))

    def remove(self, runs: DataFrame) -> None:
        """Remove the areas of ``runs``, one after the other; all others stay."""
        configuration = self.spark.sparkContext._jsc.hadoopConfiguration()
        for run in runs.select("area").toLocalIterator():
            path = self._path(run["area"])
            path.getFileSystem(configuration).delete(path, True)

    def left(self) -> DataFrame:
        """The areas that still exist."""
        return self._files(self.root).select("area")
