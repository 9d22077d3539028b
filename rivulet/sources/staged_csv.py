"""Loading staged price CSV objects, each a whole CSV text in one row, against the snapshot schema.

Rules: lines end in LF or CRLF and trailing empty lines are ignored. The first line is the header and must be
exactly ``Date,<tickers in alphabetical order>``. Every other line must have one field per column; a field may be
double-quoted, with doubled quotes for a quote and newlines allowed inside. ``Date`` is ``YYYY-MM-DD``; prices
are decimal numbers or empty (NULL). An object with any bad line loads nothing; a header-only object loads
zero rows.

Splitting a text into records, with quotes that may span lines, is the one step Spark's CSV functions cannot
do on a column, so a vectorized Python helper does only that; checking and typing the fields runs in the JVM
with higher-order functions over each object's records, without a shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.prices import DEFAULT_TICKERS

BAD_HEADER = "bad_header"
BAD_FIELD_COUNT = "bad_field_count"
BAD_VALUE = "bad_value"

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

RECORDS = T.StructType([
    T.StructField("fields", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("lines", T.ArrayType(T.LongType())),
    T.StructField("broken", T.BooleanType()),
    T.StructField("header", T.StringType()),
])


def _record_splitter():
    """Build the record splitter inside a function, so that it travels to Python workers by value and the
    workers need nothing but the standard library and pandas."""
    import csv
    import io

    csv.field_size_limit(2**31 - 1)  # the longest text a column can hold

    def split_records(text):
        """CSV records of ``text`` with the physical line each starts on, ``broken`` when quoting is broken
        (the records before the break are kept, and the broken one is a NULL record), and the first line as
        written."""
        if text is None:
            return [], [], False, None
        fields, lines = [], []
        reader = csv.reader(io.StringIO(text, newline=""), strict=True)
        start = 1
        broken = False
        try:
            for record in reader:
                fields.append(record)
                lines.append(start)
                start = reader.line_num + 1
        except csv.Error:
            broken = True
            lines.append(start)
            fields.append(None)
        while fields and fields[-1] == []:
            fields.pop()
            lines.pop()
        header = text.split("\n", 1)[0].removesuffix("\r")
        return fields, lines, broken, header

    return split_records


split_records = _record_splitter()


def _records_udf():
    split = _record_splitter()

    @F.pandas_udf(RECORDS)
    def csv_records(texts: pd.Series) -> pd.DataFrame:
        parts = [split(t) for t in texts]
        return pd.DataFrame({
            "fields": [p[0] for p in parts],
            "lines": [p[1] for p in parts],
            "broken": [p[2] for p in parts],
            "header": [p[3] for p in parts],
        })

    return csv_records


def _record_problem(record: Column, columns: int) -> Column:
    """Why a data record is bad, or NULL."""
    date = F.get(record, 0)
    date_ok = date.rlike(DATE_TEXT) & date.try_cast("date").isNotNull()
    prices_ok = F.lit(True)
    for i in range(1, columns):
        value = F.get(record, i)
        prices_ok = prices_ok & ((value == F.lit("")) | value.rlike(DECIMAL_TEXT))
    return (F.when(record.isNull() | (F.size(record) != F.lit(columns)), F.lit(BAD_FIELD_COUNT))
            .when(~(date_ok & prices_ok), F.lit(BAD_VALUE)))


def checked_objects(objects: DataFrame, tickers=DEFAULT_TICKERS, content: str = "content") -> DataFrame:
    """Every object with its ``records`` (data records only), their start ``lines``, and the first
    problem: ``bad_line`` (1-based, header = line 1) and ``reason``, both NULL when the object loads."""
    header = ["Date", *sorted(tickers)]
    columns = len(header)
    parsed = objects.withColumn("_csv", _records_udf()(content))
    records = F.col("_csv.fields")
    lines = F.col("_csv.lines")
    header_ok = (F.size(records) > F.lit(0)) & F.coalesce(F.col("_csv.header") == F.lit(",".join(header)), F.lit(False))
    data = F.slice(records, 2, F.greatest(F.size(records) - F.lit(1), F.lit(0)))
    data_lines = F.slice(lines, 2, F.greatest(F.size(lines) - F.lit(1), F.lit(0)))
    problems = F.filter(
        F.transform(data, lambda r, i: F.struct(F.get(data_lines, i).alias("line"),
                                                _record_problem(r, columns).alias("reason"))),
        lambda p: p["reason"].isNotNull())
    first = F.get(problems, 0)
    bad_line = F.when(~header_ok, F.coalesce(F.get(lines, 0), F.lit(1))).otherwise(first["line"])
    reason = F.when(~header_ok, F.lit(BAD_HEADER)).otherwise(first["reason"])
    return (parsed.withColumn("records", data).withColumn("lines", data_lines)
            .withColumn("bad_line", bad_line.cast("bigint")).withColumn("reason", reason)
            .drop("_csv"))


def _price(value: Column) -> Column:
    return F.when(value != F.lit(""), value.try_cast("double"))


def loaded_rows(checked: DataFrame, tickers=DEFAULT_TICKERS, keep=("bucket",)) -> DataFrame:
    """One typed row per data record of every object that loads, with ``row_no`` (1 for the first data
    line) and the ``keep`` columns of its object."""
    good = checked.where(F.col("reason").isNull())
    rows = good.select(*keep, F.posexplode("records").alias("_pos", "_r"))
    return rows.select(*keep, (F.col("_pos") + F.lit(1)).cast("bigint").alias("row_no"),
                       F.get("_r", 0).cast("date").alias("Date"),
                       *[_price(F.get("_r", i + 1)).alias(t) for i, t in enumerate(sorted(tickers))])


def rejected_objects(checked: DataFrame) -> DataFrame:
    """Objects that load nothing because of a bad line: ``bucket, line_no, reason``."""
    return (checked.where(F.col("reason").isNotNull())
            .select("bucket", F.col("bad_line").alias("line_no"), "reason"))
