"""Benchmark decontamination: find test phrases in training documents and cut them out.

A phrase is a run of 13 consecutive words of a benchmark item, or the whole item if it is shorter. Every Arrow batch of
documents is one training shard and gets an FM-index over its words: backward search through the ranks of a wavelet tree
finds all occurrences of all phrases together, and sampled suffix positions say where they are. Overlapping occurrences
are merged into the spans to remove.

Words that no phrase has can't be part of an occurrence, nor can a stretch of phrase words that is shorter than the
shortest phrase. The index holds the remaining stretches with a separator after each; that changes no result.

The phrases go to every executor, so their number is checked: benchmarks of more than ``MAX_PHRASE_WORDS`` words are
refused rather than cut.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.frames import text_of, with_text
from rivulet.llm.words import LETTERS_AND_DIGITS, slices, utf8, words

PHRASE_WORDS = 13
MAX_PHRASE_WORDS = 20_000_000
SAMPLE = 8


class FMIndex:
    """An index of a sequence of whole numbers above 0 that counts and locates patterns."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)  # the end is smaller than all else
        self.suffixes = self.sort_suffixes(text)
        last = text[self.suffixes - 1]  # the symbol before each suffix
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])  # how many symbols are smaller
        self.levels = []  # of the wavelet tree, highest bit first: how many zeros come before each place
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            last = np.concatenate([last[~ones], last[ones]])
        self.sampled = self.suffixes % SAMPLE == 0
        self.samples = self.suffixes[self.sampled]
        self.nth_sample = np.cumsum(self.sampled) - 1
        del self.suffixes

    @staticmethod
    def sort_suffixes(text: np.ndarray) -> np.ndarray:
        """Order suffixes by their first symbol, then by twice as many symbols each time until all differ."""
        rank, reach = text.astype(np.int64), 1
        while True:
            following = np.zeros_like(rank)
            following[:-reach] = rank[reach:] + 1
            key = rank * (following.max() + 1) + following
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            reach *= 2
            if rank[order[-1]] == len(text) - 1 or reach >= len(text):
                return order

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the first ``at`` suffixes."""
        start = np.zeros_like(at)
        for bit, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            start, at = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (start, at))
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol before each of these suffixes."""
        found = np.zeros_like(at)
        for bit, zeros in self.levels:
            one = zeros[at + 1] == zeros[at]
            found |= one.astype(found.dtype) << bit
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return found

    def search(self, patterns: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern; rows of ``patterns`` are aligned to the right."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.sampled))
        left = np.arange(len(patterns))
        for step in range(1, patterns.shape[1] + 1):
            left = left[(sizes[left] >= step) & (low[left] < high[left])]
            symbol = patterns[left, -step]
            known = symbol < len(self.before) - 1
            symbol = np.where(known, symbol, 0)
            low[left] = np.where(known, self.before[symbol] + self.rank(symbol, low[left]), 0)
            high[left] = np.where(known, self.before[symbol] + self.rank(symbol, high[left]), 0)
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Where these suffixes begin: step back to a sampled one and count the steps."""
        found, steps = np.zeros_like(at), np.zeros_like(at)
        left = np.arange(len(at))
        at = at.copy()
        while len(left := left[~self.sampled[at[left]]]):
            symbol = self.symbol(at[left])
            at[left] = self.before[symbol] + self.rank(symbol, at[left])
            steps[left] += 1
        found[:] = self.samples[self.nth_sample[at]] + steps
        return found


class Phrases(NamedTuple):
    vocabulary: np.ndarray  # sorted hashes of all words in phrases
    patterns: np.ndarray  # a row for each phrase, aligned to the right: 2 + a word's place in the vocabulary
    sizes: np.ndarray
    items: list[list[str]]  # of each phrase


def phrases_of(benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> Phrases:
    """The distinct phrases of ``benchmark`` (item_id, text). Items without words have none; an item without an id
    still has phrases but isn't named."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > 2 * MAX_PHRASE_WORDS:  # a word and what follows it take two characters at least
        raise ValueError(f"benchmark texts hold {size} characters; at most {2 * MAX_PHRASE_WORDS} can be searched at once")
    items: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item, text in benchmark.select("item_id", text_of("text")).distinct().collect():
        own = words(*utf8(pa.array([text], pa.large_string())), LETTERS_AND_DIGITS).hash.tolist()
        for i in range(max(1, len(own) - phrase_words + 1) if own else 0):
            items[tuple(own[i:i + phrase_words])].update([] if item is None else [str(item)])
    vocabulary = np.unique(np.array([w for phrase in items for w in phrase], np.uint64))
    patterns = np.zeros((len(items), phrase_words), np.int64)
    for row, phrase in zip(patterns, items):
        row[-len(phrase):] = np.searchsorted(vocabulary, np.array(phrase, np.uint64)) + 2
    return Phrases(vocabulary, patterns, np.array([len(p) for p in items], np.int64), [sorted(i) for i in items.values()])


class Shard(NamedTuple):
    n_words: np.ndarray  # of each text
    symbol: np.ndarray  # the indexed words, 1 after each stretch
    text: np.ndarray  # of each symbol
    start: np.ndarray  # in bytes from the text's beginning
    end: np.ndarray


def read_shard(column: pa.Array, phrases: Phrases) -> Shard:
    """The words of a shard that may be part of a phrase."""
    counts, parts, shortest = [], [], phrases.sizes.min() if len(phrases.sizes) else 1
    for first, part in slices(column):
        data, offsets = utf8(part)
        found = words(data, offsets, LETTERS_AND_DIGITS)
        counts.append(np.bincount(found.text, minlength=len(part)))
        if not len(phrases.vocabulary) or not len(found.hash):
            continue
        place = np.minimum(np.searchsorted(phrases.vocabulary, found.hash), len(phrases.vocabulary) - 1)
        known = np.concatenate([[False], phrases.vocabulary[place] == found.hash, [False]])
        same = np.concatenate([[False], found.text[1:] == found.text[:-1], [False]])
        begin = np.flatnonzero(known[1:-1] & ~(known[:-2] & same[:-1]))
        end = np.flatnonzero(known[1:-1] & ~(known[2:] & same[1:])) + 1
        long = end - begin >= shortest
        begin, size = begin[long], (end - begin)[long] + 1  # with the separator
        at = np.repeat(begin - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
        last = np.cumsum(size) - 1
        at[last] -= 1
        symbol = place[at] + 2
        symbol[last] = 1
        parts.append((symbol, found.text[at] + first, found.start[at] - offsets[found.text[at]],
                      found.end[at] - offsets[found.text[at]]))
    joined = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
    return Shard(np.concatenate(counts) if counts else np.zeros(0, np.int64), *joined)


def occurrences(shard: Shard, phrases: Phrases) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which indexed words lie inside an occurrence, and the items found in each text."""
    change = np.zeros(len(shard.symbol) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    if len(shard.symbol):
        index = FMIndex(shard.symbol)
        low, high = index.search(phrases.patterns, phrases.sizes)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        at = index.locate(np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(len(phrase)))
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.sizes[phrase], -1)
        for text, p in np.unique(np.stack([shard.text[at], phrase]), axis=1).T.tolist():
            items[text].update(phrases.items[p])
    return np.cumsum(change)[:-1] > 0, items


def spans_of(shard: Shard, hit: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Each text's stretches of hit words, in bytes."""
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1):
        spans[int(shard.text[a])].append((int(shard.start[a]), int(shard.end[b])))
    return spans


def find_phrases(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with what each holds of the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence), ``item_ids`` (sorted as strings), ``spans`` to remove
    (start, end in code points) and ``kept_text``, the text without them. NULL texts have no words. Columns of ``docs``
    named like a new one are replaced.
    """
    phrases = docs.sparkSession.sparkContext.broadcast(phrases_of(benchmark, phrase_words))
    new = StructType.fromDDL("n_words bigint, n_hit bigint, item_ids array<string>, "
                             "spans array<struct<start:bigint,end:bigint>>, kept_text string")
    docs = docs.select(*[c for c in docs.columns if c not in new.names and c != "text"], "text")
    names = [*docs.columns, *new.names]
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            shard = read_shard(column, phrases.value)
            hit, items = occurrences(shard, phrases.value)
            counts = np.bincount(shard.text[hit], minlength=len(column))
            spans: list[list[dict[str, int]]] = [[] for _ in range(len(column))]
            kept: dict[int, str] = {}
            for text, found in spans_of(shard, hit).items():
                raw, parts, at, chars = column[text].as_py().encode(), [], 0, 0
                for start, end in found:
                    parts.append(raw[at:start].decode())
                    chars += len(parts[-1])
                    size = len(raw[start:end].decode())
                    spans[text].append({"start": chars, "end": chars + size})
                    chars, at = chars + size, end
                kept[text] = "".join(parts) + raw[at:].decode()
            texts = column if not kept else pa.array([kept.get(i, x) for i, x in enumerate(column.to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(shard.n_words, pa.int64()), pa.array(counts, pa.int64()),
                                 pa.array([sorted(items.get(i, ())) for i in range(len(column))], pa.list_(pa.string())),
                                 pa.array(spans, span), texts], names)

    return docs.mapInArrow(run, StructType(docs.schema.fields + new.fields))


def contaminated() -> Column:
    """The rule: at least a twentieth of the words lies inside benchmark phrases."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without benchmark phrases: contaminated documents lose the spans, and go if no word is left.
    All others stay as they are."""
    found = find_phrases(docs, benchmark).where(~contaminated() | (F.col("n_hit") < F.col("n_words")))
    clean = found.withColumn("_dirty", contaminated())
    changed = with_text(clean, F.when(F.col("_dirty"), F.col("kept_text")).otherwise(F.col("text")))
    return changed.select(*docs.columns)
