"""Sharding: deal documents to shards of nearly equal size with one exchange (histogram sort).

Documents are ordered by a 62-bit key, which holds a hash of the text before a hash of the id, so copies of a text lie
side by side. The boundaries between shards are found before anything moves: every round counts the exact bytes and
rows below candidate keys across all partitions, and places new candidates around the boundaries that aren't yet close
enough. A boundary falls between two texts if one of those is close enough, and otherwise inside a group of copies.

Shards are cut further into pieces, so that no task sorts a whole shard. The counts below each piece also give every row
its place in the shard without another pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.frames import staged, text_of

SHARDS = 8
TOLERANCE = 0.005  # of a shard's size, on each side of a boundary
ID_BITS = 23
END = 1 << 62
PIECE_BYTES = 256 << 20
MOST_PIECES = 20_000  # their boundaries are known to the driver and to every task
PROBES = 8192


def key() -> Column:
    """39 bits of the text's hash, then 23 of the id's."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text_of("text")), 25), ID_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS))


def size() -> Column:
    """UTF-8 bytes of the text, and one for the end of the document."""
    return F.octet_length(text_of("text")).cast("bigint") + 1


class Boundaries(NamedTuple):
    key: np.ndarray  # ascending, from 0 to END
    size: np.ndarray  # bytes below each key
    rows: np.ndarray


def counted(keys: DataFrame, probes: np.ndarray) -> Boundaries:
    """The exact bytes and rows below each probe: one partial histogram for each partition, then their sum."""
    sent = keys.sparkSession.sparkContext.broadcast(probes)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, rows = np.zeros(len(sent.value) + 1, np.int64), np.zeros(len(sent.value) + 1, np.int64)
        for batch in batches:
            bucket = np.searchsorted(sent.value, batch.column(0).to_numpy(), "right")
            np.add.at(sizes, bucket, batch.column(1).to_numpy())
            rows += np.bincount(bucket, minlength=len(rows))
        full = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(sizes[full]), pa.array(rows[full])], ["bucket", "size", "rows"])

    parts = keys.select("key", "size").mapInArrow(histogram, "bucket bigint, size bigint, rows bigint")
    below = np.zeros((2, len(probes) + 1), np.int64)
    for bucket, size, rows in parts.groupBy("bucket").agg(F.sum("size"), F.sum("rows")).collect():
        below[:, bucket] = size, rows
    below = np.cumsum(below, axis=1)
    return Boundaries(probes, below[0][:-1], below[1][:-1])


def boundaries(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> tuple[Boundaries, np.ndarray]:
    """Where the pieces begin, and the shard of each. ``keys`` holds ``key, size``."""
    known = counted(keys, np.array([0, END]))
    total = int(known.size[-1])
    cuts = max(1, min(-(-total // (shards * PIECE_BYTES)), MOST_PIECES // shards))
    target = total * np.arange(1, shards * cuts) / (shards * cuts)
    # between shards a boundary must be close; between pieces half a piece will do
    allowed = np.where(np.arange(1, shards * cuts) % cuts == 0, tolerance * total / shards, total / shards / cuts / 2)
    while True:
        after = np.clip(np.searchsorted(known.size, target, "left"), 1, len(known.key) - 1)
        nearest = np.where(target - known.size[after - 1] <= known.size[after] - target, after - 1, after)
        far = (np.abs(known.size[nearest] - target) > allowed) & (known.key[after] - known.key[after - 1] > 1)
        if not far.any():
            break
        probes = [known.key]
        for i in np.unique(after[far]):
            low, high = int(known.key[i - 1]), int(known.key[i])
            step = max(1, (high - low) // max(16, PROBES // len(target)))
            if high - low > 2 << ID_BITS:  # between texts while there are several
                step = max(step >> ID_BITS, 1) << ID_BITS
                low = low >> ID_BITS << ID_BITS
            probes.append(np.arange(low + step, high, step))
        known = counted(keys, np.unique(np.concatenate(probes)))
    starts = np.concatenate([[0], nearest])
    return Boundaries(*(column[starts] for column in known)), np.arange(shards * cuts) // cuts


def sharded(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps).

    A NULL text has size 1. Shards differ by twice the tolerance at most, unless single documents are larger than that.
    Repeated rows each get a slot of their own; those alike in id and text stay in one shard. With few documents some
    shards may stay empty. Columns of ``docs`` named like a new one are replaced.
    """
    found, shard_of = boundaries(staged(docs.select(key().alias("key"), size().alias("size"))), shards, tolerance)
    first = found.rows[np.searchsorted(shard_of, shard_of)]  # rows below each piece's shard
    sent = docs.sparkSession.sparkContext.broadcast((found.key, shard_of, found.rows - first))

    @F.pandas_udf("piece int, shard int, before bigint")
    def placed(keys: pd.Series) -> pd.DataFrame:
        starts, shard, before = sent.value
        piece = np.searchsorted(starts, keys.to_numpy(), "right") - 1
        return pd.DataFrame({"piece": piece, "shard": shard[piece], "before": before[piece]})

    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("doc"), size().alias("size"), key().alias("key"), F.col("doc_id").alias("id"))
    rows = rows.select("*", placed("key").alias("place"))
    order = Window.partitionBy("place.piece").orderBy("key", "id")
    return rows.withColumn("n", F.row_number().over(order)).select(
        "doc.*", "size", "place.shard", (F.col("place.before") + F.col("n") - 1).alias("slot"))
