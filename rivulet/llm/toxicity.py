"""Toxicity by a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words that follow many different words in toxic texts and few in others,
so that a text copied many times doesn't add its own vocabulary. Its trie is intersected with Levenshtein automata into
one table of states, which reads all words of a batch together, letter by letter, and says which are a term or one edit
away from a term of five or more letters. Forms that ordinary texts use are no misspellings.

Each hit is weighed by the words around it: a term between quotation marks, or next to a word of reporting, counts a
quarter of one that is used. The chance of a toxic label then follows from the sum by logistic regression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.frames import staged, text_of
from rivulet.llm.logistic import SAMPLE_ROWS, chance, fit, sample
from rivulet.llm.words import LETTERS_AND_DIGITS, Words, byte_table, slices, utf8, words

# Letters, digits and the signs that stand for letters in disguised words.
DISGUISED = byte_table(bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) not in "*@$"))
QUOTED, MISSPELLED = 0.25, 0.8
AROUND = 80  # bytes on each side of a hit
MARKS = "\"“”„«»"
REPORTED = re.compile(r"\b(?:said|says|quoted?|called|word|term|cited?)\b", re.IGNORECASE)


class Automaton(NamedTuple):
    step: np.ndarray  # next state by state and class of byte; state 0 is dead
    kind: np.ndarray  # class of each byte
    edits: np.ndarray  # by state: the edits from the nearest term, or -1
    longest: int

    @classmethod
    def of(cls, terms: list[str]) -> Automaton:
        """Sets of (trie node, edits) are the states; only sets that some word reaches are built."""
        children: list[dict[int, int]] = [{}]
        allowed: dict[int, int] = {}
        for term in terms:
            node = 0
            for byte in term.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            allowed[node] = int(len(term) >= 5)
        letters = sorted({b for c in children for b in c})
        kind = np.zeros(256, np.int64)
        kind[letters] = np.arange(1, len(letters) + 1)

        def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            skipped = {(child, 1) for node, edits in places if edits == 0 for child in children[node].values()}
            return frozenset(places | skipped)

        start = closed({(0, 0)})
        number, queue, rows = {frozenset(): 0, start: 1}, [start], [[0] * (len(letters) + 1)]
        for state in queue:
            row = []
            for letter in (None, *letters):
                reached = {(children[node][letter], edits) for node, edits in state if letter in children[node]}
                reached |= {(node, 1) for node, edits in state if edits == 0}
                reached |= {(child, 1) for node, edits in state if edits == 0 for child in children[node].values()}
                after = closed(reached)
                if after not in number:
                    number[after] = len(number)
                    queue.append(after)
                row.append(number[after])
            rows.append(row)
        edits = [min([e for node, e in state if e <= allowed.get(node, -1)], default=-1) for state in number]
        return cls(np.array(rows), kind, np.array(edits), max([len(t.encode()) for t in terms], default=0) + 1)

    def read(self, data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """The words that match, and the edits of each."""
        size = found.end - found.start
        left = np.flatnonzero(size <= self.longest)
        state = np.ones(len(size), np.int64)
        state[size > self.longest] = 0
        for at in range(self.longest):
            left = left[(size[left] > at) & (state[left] > 0)]
            state[left] = self.step[state[left], self.kind[data[found.start[left] + at]]]
        hit = np.flatnonzero(self.edits[state] >= 0)
        return hit, self.edits[state[hit]]


class Lexicon(NamedTuple):
    automaton: Automaton
    ordinary: np.ndarray  # hashes of forms that ordinary texts use
    weights: np.ndarray


def quoted(data: np.ndarray, start: int, end: int) -> bool:
    """Whether the words around a hit quote or report it."""
    before = data[max(0, start - AROUND):start].tobytes().decode(errors="ignore")
    after = data[end:end + AROUND].tobytes().decode(errors="ignore")
    inside = sum(map(before.count, MARKS)) % 2 == 1 and any(m in after for m in MARKS)
    return inside or bool(REPORTED.search(before[-30:]))


def hits(column: pa.Array, automaton: Automaton, ordinary: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
    """The weighed hits of each text, and the hashes of its forms that are one edit from a term."""
    data, offsets = utf8(column)
    sums, forms = [], [[] for _ in range(len(column))]
    for table in (LETTERS_AND_DIGITS, DISGUISED):
        found, total = words(data, offsets, table), np.zeros(len(column))
        hit, edits = automaton.read(table[data], found)
        used = (edits == 0) | ~np.isin(found.hash[hit], ordinary)
        for at, edits in zip(hit[used], edits[used]):
            text, start, end = found.text[at], found.start[at], found.end[at]
            first, last = offsets[text], offsets[text + 1]
            weight = QUOTED if quoted(data[first:last], start - first, end - first) else 1.0
            total[text] += weight * (MISSPELLED if edits else 1)
            if edits:
                forms[text].append(int(found.hash[at]) - (1 << 63))
        sums.append(total)
    return np.maximum(*sums), forms


def features(weighed: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(weighed), weighed >= QUOTED, weighed >= MISSPELLED])


def lexicon_terms(texts: DataFrame) -> list[str]:
    """All terms from ``text, toxic``: found after at least five different words in toxic texts, and at least twenty times
    as often there as in others."""
    word = F.filter(F.split(F.lower(text_of("text")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    pair = F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), word).alias("before"), word.alias("word")))
    seen = (texts.select("toxic", pair.alias("pair")).where("pair.word is not null").groupBy("pair").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("clean"))
            .groupBy(F.col("pair.word").alias("word")).agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("clean")).alias("clean")))
    share = texts.agg(F.avg("toxic")).first()[0] or 0.0
    lift = F.col("toxic") * (1 - share) / ((F.col("clean") + 0.5) * max(share, 1e-9))
    rows = seen.where((F.col("toxic") >= 5) & (F.length("word") >= 3) & (lift >= 20)).orderBy(F.desc("toxic"), "word")
    return [r["word"] for r in rows.collect()]


def weighed_hits(docs: DataFrame, automaton: Automaton, ordinary: np.ndarray) -> DataFrame:
    """``toxic, weighed, forms`` of labelled texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in slices(batch.column(1)):
                weighed, forms = hits(column, automaton, ordinary)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(column)), pa.array(weighed),
                                                  pa.array(forms, pa.list_(pa.int64()))], ["toxic", "weighed", "forms"])

    return docs.select(F.col("toxic").cast("int"), text_of("text").alias("text")).mapInArrow(run, "toxic int, weighed double, forms array<bigint>")


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from at most ``most`` labelled documents (``doc_id, toxic``). Without any, every score is a half."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(sample(known, most)), "doc_id").select("toxic", "text"))
    automaton = Automaton.of(lexicon_terms(texts))
    nothing = np.zeros(0, np.uint64)
    usual = weighed_hits(texts.where("toxic = 0"), automaton, nothing).select(F.explode("forms").alias("form")).distinct().toPandas()
    ordinary = np.array([int(f) + (1 << 63) for f in usual["form"]], np.uint64)
    rows = weighed_hits(texts, automaton, ordinary).select("toxic", "weighed").toPandas()
    return Lexicon(automaton, ordinary, fit(features(rows["weighed"].to_numpy()), rows["toxic"].to_numpy(float)))


def scored(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The columns of ``docs`` but the text, with ``toxicity``, the chance of a toxic label. NULL texts are empty."""
    other = [c for c in docs.columns if c not in ("text", "toxicity")]
    docs = docs.select(*other, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in slices(batch.column(len(other))):
                score = chance(features(hits(column, lexicon.automaton, lexicon.ordinary)[0]), lexicon.weights)
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(column)).columns[:-1], pa.array(score)], [*other, "toxicity"])

    return docs.mapInArrow(run, StructType([docs.schema[c] for c in other] + StructType.fromDDL("toxicity double").fields))
