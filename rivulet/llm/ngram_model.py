"""Interpolated modified Kneser-Ney language model of word pairs, counted in Spark.

The model is a set of sorted hash arrays in the cluster's shared folder, which workers map into memory: one holds every
word with its counts, one every pair of neighbouring words. It is built in two passes over the training texts. Each task
counts what it reads before anything is shuffled, and a shuffle moves packed arrays split by hash, so a frequent word or
pair is one entry of each task. Nothing is pruned. A model of triples would hold a row for nearly every word read (about
three quarters of all triples occur once), so pairs are the longest that stay well below the input's size.

Words are what lies between white space, with A-Z in lower case; each text ends with one more token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm import shared_arrays as arrays
from rivulet.llm.frames import staged, text_of
from rivulet.llm.words import NOT_SPACE, mixed, slices, utf8, words
from rivulet.session import scratch_path

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)  # stand for the places before and after a text
# Text bytes for each part of the word and the pair arrays; a part is merged by one task.
WORD_PART, PAIR_PART = 64 << 20, 16 << 20
# Tokens a task counts before it packs them.
COUNTED = 3_000_000

Arrays = tuple[np.ndarray, ...]


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's tokens, the token before each, and the text each belongs to."""
    found = words(*utf8(column), NOT_SPACE)
    ends = np.cumsum(np.bincount(found.text, minlength=len(column)) + 1) - 1
    token = np.full(len(found.hash) + len(column), END, np.uint64)
    token[np.arange(len(found.hash)) + found.text] = found.hash
    before = np.concatenate([[START], token[:-1]])
    before[ends[:-1] + 1] = START
    text = np.repeat(np.arange(len(column)), np.diff(ends, prepend=-1))
    return token, before, text


def summed(keys: np.ndarray, *values: np.ndarray) -> Arrays:
    """The distinct keys in order, and each column summed for them."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *[np.add.reduceat(v[order], first) if len(first) else v for v in values]


def counted(keys: np.ndarray) -> Arrays:
    """The distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(first, append=len(keys)).astype(np.uint32)


def part_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def part_bits(size: int, each: int) -> int:
    """Parts are a power of two, so that the top bits of a hash name one."""
    return max(0, -(-size // each) - 1).bit_length()


def batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


class Table:
    """An array split by hash: its sorted keys and the columns beside them, mapped part by part."""

    def __init__(self, folder: str, name: str, bits: int, kinds: dict[str, str], sizes: dict[int, int]):
        self.bits, self.kinds = bits, kinds
        self.at = np.concatenate([[0], np.cumsum([sizes.get(p, 0) for p in range(1 << bits)])])
        read = lambda column, kind, p: arrays.mapped(f"{folder}/{name}-{column}-{p}", kind)
        self.keys = {p: read("key", "<u8", p) for p, n in sizes.items() if n}
        self.columns = {c: {p: read(c, kind, p) for p, n in sizes.items() if n} for c, kind in kinds.items()}

    def find(self, sought: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """For sorted hashes their numbers in the whole array (-1: absent), and their values (0 where absent)."""
        number = np.full(len(sought), -1, np.int64)
        values = {c: np.zeros(len(sought), kind) for c, kind in self.kinds.items()}
        ends = np.searchsorted(part_of(sought, self.bits), np.arange((1 << self.bits) + 1))
        for p, keys in self.keys.items():
            own = slice(ends[p], ends[p + 1])
            if own.start == own.stop:
                continue
            at = np.minimum(np.searchsorted(keys, sought[own]), len(keys) - 1)
            known = keys[at] == sought[own]
            number[own] = np.where(known, at + self.at[p], -1)
            for c in values:
                values[c][own] = np.where(known, self.columns[c][p][at], 0)
        return number, values

    def find_all(self, hashes: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The same for hashes in any order, repeats included."""
        distinct, inverse = np.unique(hashes, return_inverse=True)
        number, values = self.find(distinct)
        return number[inverse], {c: v[inverse] for c, v in values.items()}


def pair_keys(number: np.ndarray, before: np.ndarray) -> np.ndarray:
    return before.astype(np.uint64) << np.uint64(32) | number.astype(np.uint64)


class Discounts(NamedTuple):
    """What is taken from counts of 1, 2, and 3 or more."""
    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n: list[int]) -> Discounts:
        """From how many entries have the counts 1 to 4; a small corpus that lacks one of them gets plain halves."""
        if min(n) == 0:
            return cls(0.5, 0.5, 0.5)
        y = n[0] / (n[0] + 2 * n[1])
        return cls(*[min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.01), k) for k in (1, 2, 3)])

    def taken(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0, *self])[np.minimum(counts, 3)]


class Model(NamedTuple):
    folder: str
    word_bits: int
    pair_bits: int
    word_sizes: dict[int, int]
    pair_sizes: dict[int, int]
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: Discounts
    word_discounts: Discounts
    rest: float  # the share of the unigram level that the uniform level spreads over all words and the unknown one

    def open(self) -> tuple[Table, Table]:
        kinds = dict.fromkeys(("count", "before", "one", "two", "more"), "<u4") | {"count": "<u8"}
        return (Table(self.folder, "word", self.word_bits, kinds, self.word_sizes),
                Table(self.folder, "pair", self.pair_bits, {"count": "<u4"}, self.pair_sizes))


PACKED = {"part": pa.int32(), "field": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
PACKED_DDL = "part int, field int, keys binary, counts binary"


def packed(parts: np.ndarray, keys: np.ndarray, counts: np.ndarray, field: int = 0) -> list[tuple]:
    """One row for each part that has entries; equal parts lie together."""
    edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]])) if len(parts) else [0]
    return [(int(parts[a]), field, arrays.pack(keys[a:b]), arrays.pack(counts[a:b])) for a, b in zip(edges, edges[1:])]


def flushed(texts: Iterator[pa.RecordBatch], read) -> Iterator[np.ndarray]:
    """What ``read`` makes of each slice, joined until it is worth packing."""
    held, size = [], 0
    for rows in texts:
        for _, column in slices(rows.column(0)):
            held.append(read(column))
            size += len(held[-1])
            if size >= COUNTED:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def train(docs: DataFrame) -> Model:
    """Count the texts of ``docs`` and write the arrays; ``arrays.remove(model.folder)`` removes them."""
    spark = docs.sparkSession
    folder = arrays.create(scratch_path(spark, "ngrams"))
    texts = docs.select(text_of("text").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    word_bits, pair_bits = part_bits(size, WORD_PART), part_bits(size, PAIR_PART)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in flushed(batches, lambda column: tokens(column)[0]):
            keys, counts = counted(found)
            keys, counts = np.append(keys, START), np.append(counts, 0).astype(np.uint32)  # a context, never a token
            order = np.argsort(keys)
            yield batch(packed(part_of(keys[order], word_bits), keys[order], counts[order]), PACKED)

    def merge_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, counts = summed(np.concatenate([arrays.unpack(x.as_py(), "<u8") for x in table["keys"]]),
                              np.concatenate([arrays.unpack(x.as_py(), "<u4") for x in table["counts"]]).astype(np.uint64))
        arrays.write(f"{folder}/word-key-{part}", keys)
        arrays.write(f"{folder}/word-count-{part}", counts)
        return pa.table({"part": [part], "size": [len(keys)], "words": [int((counts > 0).sum())], "tokens": [int(counts.sum())]})

    parts = (texts.mapInArrow(count_words, PACKED_DDL).groupBy("part")
             .applyInArrow(merge_words, "part bigint, size bigint, words bigint, tokens bigint").collect())
    word_sizes = {r["part"]: r["size"] for r in parts}
    if sum(word_sizes.values()) >= 1 << 32:
        raise ValueError("pairs are numbered for fewer than 2^32 distinct words")
    starts = np.concatenate([[0], np.cumsum([word_sizes.get(p, 0) for p in range(1 << word_bits)])])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Table(folder, "word", word_bits, {}, word_sizes)

        def read(column: pa.Array) -> np.ndarray:
            token, before, _ = tokens(column)
            number = vocabulary.find_all(np.append(token, START))[0]
            previous = np.concatenate([number[-1:], number[:-2]])
            return pair_keys(number[:-1], np.where(before == START, number[-1], previous))

        for found in flushed(batches, read):
            keys, counts = counted(found)
            parts = part_of(mixed(keys), pair_bits)
            order = np.argsort(parts, kind="stable")  # within a part the keys stay sorted and pack well
            yield batch(packed(parts[order], keys[order], counts[order]), PACKED)

    def merge_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, counts = summed(np.concatenate([arrays.unpack(x.as_py(), "<u8") for x in table["keys"]]),
                              np.concatenate([arrays.unpack(x.as_py(), "<u4") for x in table["counts"]]))
        hashes = mixed(keys)
        order = np.argsort(hashes)
        arrays.write(f"{folder}/pair-key-{part}", hashes[order])
        arrays.write(f"{folder}/pair-count-{part}", counts[order].astype(np.uint32))
        del hashes, order
        before, token = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
        rows = []
        for field, number in enumerate((token, before[counts == 1], before[counts == 2], before[counts > 2])):
            number, types = counted(number)
            rows += packed(np.searchsorted(starts, number.astype(np.int64), "right") - 1, number, types, field)
        totals = np.array([part, len(keys), *np.bincount(np.minimum(counts, 5), minlength=6)[1:5]], np.int64)
        return pa.Table.from_batches([batch([*rows, (-1 - part, -1, totals.tobytes(), b"")], PACKED)])

    def merge_types(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        kinds = ["totals"] + [f"n{i}" for i in range(5)]
        if part < 0:
            rows = [np.frombuffer(x.as_py(), np.int64) for x in table["keys"]]
            return pa.table({"word": [False] * len(rows)} | {c: [int(r[i]) for r in rows] for i, c in enumerate(kinds)})
        types = np.zeros((4, word_sizes[part]), np.int64)
        for field, keys, counts in zip(table["field"].to_pylist(), table["keys"], table["counts"]):
            types[field, arrays.unpack(keys.as_py(), "<u8").astype(np.int64) - starts[part]] += arrays.unpack(counts.as_py(), "<u4")
        for name, column in zip(("before", "one", "two", "more"), types):
            arrays.write(f"{folder}/word-{name}-{part}", column.astype(np.uint32))
        spread = np.bincount(np.minimum(types[0], 5), minlength=6)[1:]
        return pa.table({"word": [True], "totals": [part]} | {f"n{i}": [int(n)] for i, n in enumerate(spread)})

    merged = (texts.mapInArrow(count_pairs, PACKED_DDL).groupBy("part").applyInArrow(merge_pairs, PACKED_DDL)
              .groupBy("part").applyInArrow(merge_types, "word boolean, totals bigint, n0 bigint, n1 bigint, n2 bigint, n3 bigint, n4 bigint")
              .collect())
    pairs, single = [r for r in merged if not r["word"]], [r for r in merged if r["word"]]
    n_pairs = sum(r["n0"] for r in pairs)
    word_discounts = Discounts.of([sum(r[f"n{i}"] for r in single) for i in range(4)])
    more = sum(r["n2"] + r["n3"] + r["n4"] for r in single)
    taken = word_discounts.one * sum(r["n0"] for r in single) + word_discounts.two * sum(r["n1"] for r in single) + word_discounts.more * more
    return Model(folder, word_bits, pair_bits, word_sizes, {r["totals"]: r["n0"] for r in pairs},
                 sum(r["tokens"] for r in parts), sum(r["words"] for r in parts), n_pairs,
                 Discounts.of([sum(r[f"n{i}"] for r in pairs) for i in range(1, 5)]), word_discounts,
                 taken / n_pairs if n_pairs else 1.0)


def log_probabilities(model: Model, tables: tuple[Table, Table], column: pa.Array) -> dict[str, np.ndarray]:
    """For each text its tokens, those known, and its log10 probability by this model and by smoothed word counts."""
    token, before, text = tokens(column)
    number, word = tables[0].find_all(np.append(token, START))
    previous = np.where(before == START, number[-1], np.concatenate([number[-1:], number[:-2]]))
    at = np.where(before == START, len(token), np.arange(len(token)) - 1)  # where the token before is looked up
    number, current, context = number[:-1], {c: v[:-1] for c, v in word.items()}, {c: v[at] for c, v in word.items()}
    known = (number >= 0) & (previous >= 0)
    pair = np.zeros(len(token), np.int64)
    pair[known] = tables[1].find_all(mixed(pair_keys(number[known], previous[known])))[1]["count"]
    kinds = current["before"].astype(np.int64)
    lower = (np.maximum(kinds - model.word_discounts.taken(kinds), 0) / max(model.n_pairs, 1) + model.rest / (model.n_words + 1))
    discounts = model.pair_discounts
    taken = discounts.one * context["one"] + discounts.two * context["two"] + discounts.more * context["more"]
    # Every token but the last of a text is followed by one, so a context occurs as often as its word, and the start once a text.
    seen = np.where(before == START, model_texts(tables[0]), context["count"].astype(np.int64))
    follows = np.maximum(seen, 1)
    chance = np.where(seen > 0, np.maximum(pair - discounts.taken(pair), 0) / follows + taken / follows * lower, lower)
    count = current["count"].astype(np.float64)
    base = np.log10((count + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
    sums = lambda weights: np.bincount(text, weights, minlength=len(column))
    return {"n_tokens": sums(None), "n_known": sums(count > 0).astype(np.int64), "base_score": sums(base), "score": sums(np.log10(chance))}


def model_texts(vocabulary: Table) -> int:
    """How many texts the model has read: each has one end."""
    return int(vocabulary.find(np.array([END]))[1]["count"][0])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` but the text, with ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    A NULL text is empty and has its end as only token. Columns of ``docs`` named like a new one are replaced.
    """
    new = StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double, perplexity double")
    other = [c for c in docs.columns if c != "text" and c not in new.names]
    docs = docs.select(*other, "text")
    names = [*other, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.open()
        for rows in batches:
            for at, column in slices(rows.column(len(other))):
                found = log_probabilities(model, tables, column)
                found["perplexity"] = 10 ** (-found["score"] / found["n_tokens"])
                yield pa.RecordBatch.from_arrays(rows.slice(at, len(column)).columns[:-1] + [pa.array(found[c]) for c in new.names], names)

    return docs.mapInArrow(run, StructType([docs.schema[c] for c in other] + new.fields))


def train_and_score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all of ``docs`` by a model of those that aren't held out. The model's files are removed at the end."""
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(marked.where(~F.col("held_out")))
    scored = staged(score(marked, model))
    arrays.remove(model.folder)
    return scored.withColumn("train_tokens", F.lit(model.n_tokens).cast("bigint"))
