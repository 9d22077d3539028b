"""Writers: append-only tables, CSV staging folders, and reading a staged folder back in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet import schemas
from rivulet.operators.columns import quoted
from rivulet.operators.ordered import number_rows


# The two sides of a post table.
ACCEPTED = "accepted"
REJECTED = "rejected"


def append_table(df: DataFrame, path: str, schema: StructType) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it with ``schema`` when missing.

    Rows are cast to the declared schema by name; existing files are never rewritten, and appending the
    same rows twice keeps both copies.
    """
    conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    conformed.write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an append-only table written by ``append_table`` or a streaming file sink."""
    return spark.read.schema(schema).parquet(path)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The raw posts of a post table, in which rejected messages are kept apart by folder."""
    posts = spark.read.schema(f"{schemas.RAW_POST.toDDL()}, outcome string").parquet(path)
    return posts.where(F.col("outcome") == ACCEPTED).drop("outcome")


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The rejected side of a post table: what is known of each row, and the reason."""
    rejected = spark.read.parquet(path).where(F.col("outcome") == REJECTED)
    return rejected.drop("outcome", *schemas.RAW_POST.fieldNames())


def land_keep_alive(times: DataFrame, path: str) -> None:
    """Land an empty feed line for each time in ``received_at``, as a feed does that has nothing to say."""
    lines = times.select("received_at", F.lit("keep-alive").alias("landed_file"), F.lit("").alias("value"))
    lines.where(F.col("received_at").isNotNull()).write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str, order: str = "Date") -> None:
    """Stage ``df`` as a folder of UTF-8 CSV files, each with a header line.

    Rows are range-partitioned by ``order``, so reading the files in name order gives ascending ``order``.
    NULL and NaN become empty fields; doubles print so that they read back to the same value.
    """
    cleaned = df.select(*[F.when(~F.isnan(quoted(c)), F.col(quoted(c))).alias(c) if t in ("double", "float")
                          else F.col(quoted(c)) for c, t in df.dtypes])
    (cleaned.orderBy(order).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("nullValue", "")
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a staged CSV folder against ``schema``: the header of every file is checked against the schema's
    column names, quoted newlines are allowed, and any bad line fails the load."""
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("escape", '"').option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def read_csv_in_file_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Data lines of a staged CSV folder with ``row_no``, their 1-based position when the files are read in
    name order and each file top to bottom, headers skipped.

    Lines keep their place through the file name, the start of the file block they were read from, and the
    increasing row id inside that block.
    """
    header = ",".join(f.name for f in schema.fields)
    lines = (spark.read.text(path)
             .select("value",
                     F.col("_metadata.file_name").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_seq"))
             .where(F.col("value") != F.lit(header)))
    numbered = number_rows(lines, ["_seq"], ["_file", "_block"])
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = numbered.select("row_no", F.from_csv("value", ddl,
                                                  {"mode": "FAILFAST", "dateFormat": "yyyy-MM-dd"}).alias("r"))
    return parsed.select("row_no", *[F.col("r")[f.name].alias(f.name) for f in schema.fields])
