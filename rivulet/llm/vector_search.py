"""Exact top-k search by inner product with vector-approximation files.

Vectors are packed in blocks, each with its exact values and a much smaller approximation: every component is quantised
to one of 256 cells. A scan of the cells bounds each inner product from both sides; exact vectors are then read in the
order of their upper bounds until the k-th result can't be beaten. Every block of queries meets every block of
candidates once, in a task of its own size, and the best k of each block are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
CELLS = 256
BLOCK = 4_096  # candidates
QUERY_BLOCK = 256

PACKED = "dims int, ids binary, exact binary, cells binary, low binary, width binary"


class Block(NamedTuple):
    ids: np.ndarray
    exact: np.ndarray  # whole numbers, a row for each vector
    cells: np.ndarray
    low: np.ndarray  # the lowest cell's lower edge in each dimension
    width: np.ndarray  # of a cell


def whole_numbers(column: pa.Array, ids: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each length, every component x as floor(256 * x). Vectors that are NULL, empty or hold a NULL
    or non-finite component, or that have no id, are left out."""
    size = np.diff(np.asarray(column.offsets))
    values = column.flatten() if column.null_count == 0 else None
    if values is None:  # a NULL list may still own values
        column = pa.array([[] if x is None else x for x in column.to_pylist()], pa.list_(pa.float64()))
        size, values = np.diff(np.asarray(column.offsets)), column.flatten()
    values = values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    start = np.cumsum(size) - size
    named = ids.is_valid().to_numpy(zero_copy_only=False)
    numbers = ids.fill_null(0).to_numpy()
    for length in np.unique(size[size > 0]):
        rows = np.flatnonzero((size == length) & named)
        vectors = values[start[rows][:, None] + np.arange(length)]
        finite = np.isfinite(vectors).all(axis=1)
        yield numbers[rows[finite]], np.floor(vectors[finite] * SCALE).astype(np.int64)


def pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of at most ``size`` vectors with their approximations."""
    for batch in batches:
        for ids, vectors in whole_numbers(batch.column(1), batch.column(0)):
            for at in range(0, len(ids), size):
                part = vectors[at:at + size]
                low = part.min(axis=0)
                width = (part.max(axis=0) - low) // CELLS + 1
                cells = ((part - low) // width).astype(np.uint8)
                row = [[part.shape[1]], *[[x.tobytes()] for x in (ids[at:at + size], part, cells, low, width)]]
                yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), *[pa.array(x, pa.binary()) for x in row[1:]]],
                                                 ["dims", "ids", "exact", "cells", "low", "width"])


def unpack(row: dict) -> Block:
    read = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
    shape = (-1, row["dims"])
    return Block(read("ids"), read("exact").reshape(shape), read("cells", np.uint8).reshape(shape), read("low"), read("width"))


def bounds(block: Block, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each query can have with each vector, seen from its cells alone."""
    step = queries * block.width
    base = queries @ block.low
    scanned = step.astype(np.float32) @ block.cells.T.astype(np.float32)
    slack = 1 + np.abs(step).sum(axis=1) * CELLS * queries.shape[1] * 1e-7  # of single precision
    within = block.width - 1  # components are whole numbers
    low = base + np.minimum(queries, 0) @ within - slack
    high = base + np.maximum(queries, 0) @ within + slack
    return scanned + low[:, None], scanned + high[:, None]


def best(block: Block, query_id: int, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of a block, ties to the smaller id, the query's own row left out."""
    own = block.ids == query_id
    low, high = np.where(own, -np.inf, low), np.where(own, -np.inf, high)
    kth = np.partition(low, -k)[-k] if len(low) > k else -np.inf
    order = np.flatnonzero((high >= kth) & ~own)
    order = order[np.argsort(-high[order], kind="stable")]
    found: list[tuple[int, int]] = []
    at, size = 0, 4 * k
    while at < len(order) and (len(found) < k or high[order[at]] >= found[-1][0]):
        near = order[at:at + size]
        found += zip((block.exact[near] @ query).tolist(), block.ids[near].tolist())
        found = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
        at, size = at + size, size * 2
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the k vectors of highest inner product: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id`` and ``embedding``; components x count as floor(256 * x), and scores are exact while
    they fit a long. A query isn't its own result; queries with fewer than k others return all of them, and vectors of
    different length don't meet. Repeated ids are separate candidates.
    """
    number = max(1, -(-queries.count() // QUERY_BLOCK))
    packed = lambda rows, size: rows.select("vec_id", "embedding").mapInArrow(lambda b: pack(b, size), PACKED)
    asked = packed(queries.repartition(number), QUERY_BLOCK)
    asked = asked.select("dims", F.col("ids").alias("query_ids"), F.col("exact").alias("queries"))
    # Candidates are dealt over slots and each slot gets all queries, so neither side is ever whole in one place.
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = packed(vectors, BLOCK).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots))).repartition(slots, "slot")
    asked = asked.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slots - 1).cast("bigint"))))
    pairs = dealt.join(asked.repartition(slots, "slot"), ["slot", "dims"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block, ids = unpack(row), np.frombuffer(row["query_ids"], np.int64)
                asked = np.frombuffer(row["queries"], np.int64).reshape(-1, row["dims"])
                low, high = bounds(block, asked)
                rows = [(int(q), x, s) for n, q in enumerate(ids) for s, x in best(block, q, asked[n], low[n], high[n], k)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))],
                                                 ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
