"""A table that is replaced as a whole, where readers never see a partial or failed replacement.

Each replacement writes a new version folder ``v<number>`` under the table path. Spark's file committer puts
the ``_SUCCESS`` marker into a folder only after every task has committed, so readers take the highest
version holding that marker; a failed write leaves a version without it, which readers skip, and the previous
snapshot stays readable. Old versions are left for the owner of the table to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rivulet.operators.columns import quoted

VERSION_PREFIX = "v"
VERSION_DIGITS = 10


class SnapshotTable:
    """A replaceable table at ``path`` (any Hadoop-supported file system) with a declared ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[tuple[int, bool]]:
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
                committed = fs.exists(status.getPath().suffix("/_SUCCESS"))
                found.append((int(name[1:]), committed))
        return sorted(found)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version:0{VERSION_DIGITS}d}"

    def current_version(self) -> int | None:
        committed = [v for v, ok in self._versions() if ok]
        return committed[-1] if committed else None

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the new snapshot and return its version; on failure the old one stays current."""
        versions = self._versions()
        version = (versions[-1][0] + 1) if versions else 1
        columns = [df[quoted(f.name)].cast(f.dataType).alias(f.name) for f in self.schema.fields]
        df.select(*columns).write.mode("errorifexists").parquet(self._folder(version))
        return version

    def read(self) -> DataFrame:
        """The current snapshot; empty when none was ever committed."""
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version))
