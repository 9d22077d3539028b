"""Columns that are expensive to compute and must be computed once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each evaluated exactly once per row.

    Catalyst substitutes a derived column into every filter and projection that reads it, so a column such as
    a parsed JSON payload would be parsed again for each use. Producing the columns from a one-element
    ``inline`` generator gives them a single point of evaluation that later filters and projections read as
    plain attributes.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))


def quoted(name: str) -> str:
    """A column's name as a reference to it, also when it holds a point, as ``BRK.B`` does."""
    return "`" + name.replace("`", "``") + "`"
