"""Quality classifier by co-training.

Two classifiers see different sides of a document: one its words and how they are written, the other its page (source,
language, size, and how it is laid out and marked up). They start from labelled documents. In each round both score all
unlabelled documents, and each learns from those that the other is surest about. At the end the two are calibrated and
combined on labelled documents that neither has learned from, and all documents are scored.

Only the rows that a classifier is fitted on are a sample, of ``SAMPLE_ROWS`` labelled ones and as many that the other
one labelled. Its cut-offs come from the scores of all unlabelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.frames import staged
from rivulet.llm.logistic import SAMPLE_ROWS, chance, fit, logit
from rivulet.llm.words import NOT_SPACE, slices, utf8, words

ROUNDS = 5
SURE_SHARE = 0.1  # of the unlabelled documents; each classifier labels this many more in each round
WORDS, SOURCES, LANGUAGES = 128, 32, 8  # yes-or-no features, by hash; each side has a multiple of 8
FIGURES = (10, 5)  # other features of each side
BINS = 6000  # of a classifier's logits, which lie between -30 and 30
MARKS = tuple(map(ord, "!#$%&*|<>"))


def one_of(column: pa.Array, n: int) -> np.ndarray:
    """A text column as n yes-or-no features, by hash."""
    codes = {x: crc32(str(x).encode()) % n for x in column.unique().to_pylist()}
    return np.eye(n)[[codes[x] for x in column.to_pylist()]]


def views(text: pa.Array, source: pa.Array, lang: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of both sides for a slice of documents."""
    data, offsets = utf8(text)
    n_bytes = np.diff(offsets)
    found = words(data, offsets, NOT_SPACE)
    n = np.bincount(found.text, minlength=len(text))
    size = found.end - found.start
    mean = lambda values: np.bincount(found.text, values, minlength=len(text)) / np.maximum(n, 1)
    again = np.concatenate([[False], (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])])[:len(found.hash)]
    distinct = np.unique(found.text.astype(np.uint64) << np.uint64(48) | found.hash >> np.uint64(16)) >> np.uint64(48)
    used = np.zeros((len(text), WORDS))
    used[found.text, (found.hash >> np.uint64(32)).astype(np.int64) % WORDS] = 1
    share = lambda hit: np.diff(np.concatenate([[0], np.cumsum(hit)])[offsets]) / np.maximum(n_bytes, 1)
    ends = data[found.end - 1] if len(found.end) else np.zeros(0, np.uint8)
    content = np.column_stack([
        np.log1p(n), mean(size) / 10, mean(size <= 3), mean(size > 15), mean(again),
        np.bincount(distinct.astype(np.int64), minlength=len(text)) / np.maximum(n, 1),
        mean((ends >= 97) & (ends <= 122) | (ends >= 128)), mean(np.isin(ends, (44, 46))),
        share((data >= 65) & (data <= 90)), 10 * share((data >= 48) & (data <= 57)), used])
    lines = np.diff(np.concatenate([[0], np.cumsum(data == 10)])[offsets]) + 1
    page = np.column_stack([
        np.log1p(n_bytes), np.log1p(lines), np.log1p(n_bytes / lines), 10 * share(np.isin(data, MARKS)), n == 0,
        one_of(source, SOURCES), one_of(lang, LANGUAGES)])
    return content, page


class Classifier(NamedTuple):
    content: np.ndarray
    page: np.ndarray
    combined: np.ndarray  # of both logits

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        return chance(np.column_stack([logit(content, self.content), logit(page, self.page)]), self.combined)


def packed(side: np.ndarray, figures: int) -> list[bytes]:
    """The features of one side by document: its figures, then a bit for each yes-or-no feature."""
    return [a.tobytes() + b.tobytes() for a, b in zip(side[:, :figures].astype(np.float32), np.packbits(side[:, figures:] > 0, axis=1))]


def unpacked(column: pa.Array, figures: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return np.column_stack([np.ascontiguousarray(rows[:, :4 * figures]).view(np.float32), np.unpackbits(rows[:, 4 * figures:], axis=1)]).astype(float)


def featured(docs: DataFrame) -> DataFrame:
    """``doc_id, content, page``: the features of both sides, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in slices(batch.column(1)):
                rest = batch.slice(at, len(text))
                lists = [pa.array(packed(x, n), pa.binary()) for x, n in zip(views(text, rest.column(2), rest.column(3)), FIGURES)]
                yield pa.RecordBatch.from_arrays([rest.column(0), *lists], ["doc_id", "content", "page"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text", F.col("source").cast("string"), F.col("lang").cast("string"))
            .mapInArrow(run, "doc_id bigint, content binary, page binary"))


def bin_of(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.minimum((logit(features, weights) + 30) * (BINS / 60), BINS - 1).astype(np.int64)


def score_counts(pool: DataFrame, weights: list[np.ndarray]) -> np.ndarray:
    """How many documents of the whole pool each classifier puts in each bin of its scores."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * BINS, np.int64)
        for batch in filter(len, batches):
            for side in (0, 1):
                total += np.bincount(bin_of(unpacked(batch.column(side), FIGURES[side]), weights[side]) + side * BINS, minlength=2 * BINS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bin", "n"])

    found = pool.select("content", "page").mapInArrow(count, "bin bigint, n bigint").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * BINS, np.int64)
    counts[found["bin"]] = found["n"]
    return counts.reshape(2, BINS)


def surest(pool: DataFrame, weights: list[np.ndarray], share: float, good: float, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each side, features and labels of documents that the other side is surest about.

    These are ``share`` of the pool, ``good`` of them labelled 1. At most about ``most`` of them are returned, chosen by
    the hash in ``dice``."""
    cuts = []
    for counts in score_counts(pool, weights):
        below = np.cumsum(counts)
        low = int(np.searchsorted(below, share * (1 - good) * below[-1]))
        high = int(np.searchsorted(below, (1 - share * good) * below[-1]))
        low, high = min(low, BINS // 2 - 1), max(high, BINS // 2)  # a label never contradicts the score
        chosen = below[low] + below[-1] - (below[high - 1])
        cuts.append((low, high, min(1.0, most / max(1, chosen))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            dice = batch.column(2).to_numpy()
            for side, (low, high, rate) in enumerate(cuts):
                at = bin_of(unpacked(batch.column(side), FIGURES[side]), weights[side])
                rows = np.flatnonzero(((at <= low) | (at >= high)) & (dice < rate))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), 1 - side)), batch.column(1 - side).take(pa.array(rows)), pa.array(at[rows] >= high)],
                                                 ["side", "features", "label"])

    found = pool.select("content", "page", "dice").mapInArrow(run, "side bigint, features binary, label boolean").toPandas()
    told = [found[found["side"] == side] for side in (0, 1)]
    return [(unpacked(pa.array(rows["features"], pa.binary()), FIGURES[side]), rows["label"].to_numpy(float)) if len(rows) else (None, np.zeros(0))
            for side, rows in enumerate(told)]


def co_train(labelled: list[np.ndarray], label: np.ndarray, pool: DataFrame, most: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> Classifier:
    """``labelled`` holds the content and the page features; every fifth document of it is kept for the calibration.
    ``pool`` holds ``content, page, dice`` of all unlabelled documents."""
    kept = np.arange(len(label)) % 5 == 0 if len(label) >= 50 else np.ones(len(label), bool)
    learn = ~kept if len(label) >= 50 else kept
    weights = [fit(x[learn], label[learn]) for x in labelled]
    for turn in range(1, rounds + 1 if not pool.isEmpty() else 1):
        told = surest(pool, weights, SURE_SHARE * turn, label[learn].mean(), most)
        weights = [fit(np.concatenate([x[learn], more]), np.concatenate([label[learn], given])) if len(given) else fit(x[learn], label[learn])
                   for x, (more, given) in zip(labelled, told)]
    logits = np.column_stack([logit(x[kept], w) for x, w in zip(labelled, weights)])
    return Classifier(*weights, fit(logits, label[kept]))


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> Classifier:
    """Fit on about ``most`` labelled (``doc_id, quality``) and as many unlabelled documents, the latter chosen by scores
    of all of them.

    Without any labelled document every score is a half."""
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("quality"))
    dice = F.pmod(F.xxhash64("doc_id", "content", "page"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = staged(featured(docs).join(known, "doc_id", "left").withColumn("dice", dice))
    fitted = rows.where("quality is not null")
    n = fitted.count()
    if not n:
        return Classifier(*(np.zeros(k + 1) for k in (FIGURES[0] + WORDS, FIGURES[1] + SOURCES + LANGUAGES, 2)))
    fitted = fitted.where(F.col("dice") < most / n).toPandas().sort_values(["dice", "doc_id"])
    labelled = [unpacked(pa.array(fitted[c], pa.binary()), k) for c, k in zip(("content", "page"), FIGURES)]
    return co_train(labelled, fitted["quality"].to_numpy(float), rows.where("quality is null"), most)


def scored(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``quality_score``, the chance that a document is good. NULLs are read as empty texts and as values
    of their own; a column of that name is replaced."""
    names = [c for c in docs.columns if c != "quality_score"]
    docs = docs.select(*names)
    at_text, at_source, at_lang = (names.index(c) for c in ("text", "source", "lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in slices(batch.column(at_text)):
                rest = batch.slice(at, len(text))
                score = model.score(*views(text, rest.column(at_source), rest.column(at_lang)))
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(score)], [*names, "quality_score"])

    return docs.mapInArrow(run, StructType(docs.schema.fields + StructType.fromDDL("quality_score double").fields))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` that are more likely good than not."""
    return scored(docs, train(docs, labels)).where("quality_score >= 0.5").select(*docs.columns)
