"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.frames import staged


def connected(links: DataFrame) -> DataFrame:
    """For links ``a, b`` (whole numbers) each linked ``node`` with ``root``, the smallest node it is connected to.

    Every round a node takes the smallest root among its neighbours, then its root's root, so chains halve each time.
    A node with very many links is one partial minimum on each task.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "a", "b")
    roots = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "node", "root")
    while True:
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        closer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        closer = staged(closer, "node", "root")
        above = closer.select(F.col("node").alias("root"), F.col("root").alias("above"))
        after = staged(closer.join(above, "root").select("node", "old", F.least("root", "above").alias("root")), "node", "root")
        roots = after.select("node", "root")
        if after.where("old != root").isEmpty():
            return roots
