"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def text_of(column: str | Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def staged(df: DataFrame, *keys: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Spark remembers how checkpointed rows were partitioned and would join them in place, which leaves a hot key
    in one task. The ``keys`` (whole numbers) are therefore passed through an addition, after which a join
    exchanges both of its sides and adaptive execution may split a hot partition.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint().withColumns({k: F.col(k) + F.lit(0) for k in keys})


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text; ``n_chars``, where there is one, follows it."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else changed
