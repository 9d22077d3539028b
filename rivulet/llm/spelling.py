"""Spelling variants: group rare spellings with the common word they are one letter away from.

Two words with one letter inserted, deleted or replaced agree in the first or in the second half of either. An FM-index
over the vocabulary, with a mark between words, finds them: the words that share a half are one range of sorted suffixes,
and the range narrows letter by letter as the match is extended across the other half, where one difference is allowed.
The index is bidirectional: it holds the text in both directions and keeps both ranges in step, so that a match may grow
to either side and still names its word.

No task holds the whole vocabulary. Words that share their first three letters meet in one block for the search that
begins with the first half, and those that share their last three for the other. Where more words share three letters than
a block should hold, they are dealt to several parts, and every part is searched for the words of every part.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.decontaminate import FMIndex
from rivulet.llm.frames import staged, text_of

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST = 7
LEAST_COUNT = 2
MORE_COMMON = 10  # how many times as often as the variant the main form occurs
SHARED = 3  # letters; no half is shorter
BLOCK_WORDS = 20_000
MARK = 1  # between words, smaller than all letters


def runs(text: str | Column, shortest: int = SHORTEST) -> Column:
    """The runs of letters in a text that are long enough, A-Z in lower case; none for NULL."""
    found = F.regexp_extract_all(text_of(text), F.lit(LETTERS), F.lit(0))
    return F.filter(F.transform(found, lambda w: F.translate(w, string.ascii_uppercase, string.ascii_lowercase)),
                    lambda w: F.length(w) >= shortest)


class TwoWayIndex:
    """Sorted words as one text, indexed from both ends."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(letters)
        self.ahead = FMIndex(self.text(words))
        self.back = FMIndex(self.text(words)[::-1])
        self.bottom = {id(i): self.lowest(i) for i in (self.ahead, self.back)}

    def text(self, words: list[str]) -> np.ndarray:
        """The words as numbers, with a mark before each and after the last. Letters that no indexed word has become 0."""
        letters = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(letters == 0, MARK, np.where(self.alphabet[place] == letters, place + 2, 0)).astype(np.int64)

    def lowest(self, index: FMIndex) -> np.ndarray:
        """Where each symbol's places begin at the bottom of the wavelet tree."""
        symbol = np.arange(len(self.alphabet) + 2)
        at = np.zeros_like(symbol)
        for bit, zeros in index.levels:
            at = np.where(symbol >> bit & 1 == 1, zeros[-1] + at - zeros[at], zeros[at])
        return at

    def grow(self, index: FMIndex, low: np.ndarray, high: np.ndarray, other: np.ndarray,
             symbol: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Extend matches by ``symbol`` at the side that ``index`` reads, or by every symbol that occurs there.

        ``low`` to ``high`` is a match's range in ``index``, and ``other`` the start of its range in the other one. Returns
        the extended matches: which one each comes from, its symbol, and the same three values.
        """
        match, found, smaller = np.arange(len(low)), np.zeros_like(low), np.zeros_like(low)
        for bit, zeros in index.levels:
            zero_low, zero_high = zeros[low], zeros[high]
            ones = np.stack([zeros[-1] + low - zero_low, zeros[-1] + high - zero_high, found | 1 << bit, smaller + zero_high - zero_low, match])
            none = np.stack([zero_low, zero_high, found, smaller, match])
            if symbol is None:
                both = np.concatenate([none, ones], axis=1)
            else:
                both = np.where(symbol[match] >> bit & 1 == 1, ones, none)
            low, high, found, smaller, match = both[:, both[0] < both[1]]
        start = index.before[found] - self.bottom[id(index)][found]
        return match, found, start + low, start + high, other[match] + smaller


def near_words(words: list[str], wanted: list[str], second_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``words`` differ by one letter from each of ``wanted`` and share its first half, or the
    second. Returns places in ``wanted`` and in ``words``, without repeats."""
    index = TwoWayIndex(words)
    main = index.ahead if second_half else index.back  # an FM-index grows towards the start of its text
    text = index.text([w[::-1] for w in wanted] if second_half else wanted)
    size = np.array([len(w) for w in wanted])
    start = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    end = start + size + 1  # the mark after the word
    exact = start + 1 + (size - size // 2 if second_half else size // 2)

    # a match: number of the wanted word, place in it, whether it has its difference, and the ranges
    word, at, changed = np.arange(len(wanted)), start.copy(), np.zeros(len(wanted), np.int64)
    low, high, other = np.zeros_like(at), np.full_like(at, len(main.sampled)), np.zeros_like(at)
    found: list[np.ndarray] = []
    while len(word):
        known = np.flatnonzero(text[at])
        match, _, l, h, o = index.grow(main, low[known], high[known], other[known], text[at[known]])
        match = known[match]
        following = [np.stack([word[match], at[match] + 1, changed[match], l, h, o])]
        open_ = np.flatnonzero((changed == 0) & (at >= exact[word]))
        if len(open_):
            match, symbol, l, h, o = index.grow(main, low[open_], high[open_], other[open_])
            match = open_[match]
            letter = symbol > MARK
            inserted = np.stack([word[match], at[match], np.ones_like(match), l, h, o])[:, letter]
            replaced = letter & (text[at[match]] != MARK) & (symbol != text[at[match]])
            following += [inserted, np.stack([word[match], at[match] + 1, np.ones_like(match), l, h, o])[:, replaced]]
            skipped = open_[text[at[open_]] != MARK]
            following.append(np.stack([word[skipped], at[skipped] + 1, np.ones_like(skipped), low[skipped], high[skipped], other[skipped]]))
        state = np.concatenate(following, axis=1)
        whole = state[1] > end[state[0]]
        done = state[:, whole & (state[2] == 1)]
        # marks come before all letters: after the end and the last mark, the suffixes begin with the words in order
        found.append(np.stack([done[0], (done[3] if second_half else done[5]) - 2]))
        word, at, changed, low, high, other = state[:, ~whole]
    pairs = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=1)
    return pairs[0], pairs[1]


def near_pairs(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Pairs of words that differ by one letter, in both directions: ``word, near, near_n``. A pair may come twice.

    ``vocabulary`` holds ``word, n`` without repeats, each word of ``SHORTEST`` letters at least.
    """
    sides = F.explode(F.array(F.struct(F.lit(False).alias("second_half"), F.left("word", F.lit(SHARED)).alias("part")),
                              F.struct(F.lit(True).alias("second_half"), F.right("word", F.lit(SHARED)).alias("part")))).alias("side")
    rows = vocabulary.select("word", "n", sides).select("word", "n", "side.*")
    parts = rows.groupBy("second_half", "part").agg(F.ceil(F.count("*") / block_words).alias("cuts"), F.count("*").alias("words"))
    parts = staged(parts)
    blocks = int(parts.agg(F.ceil(F.sum(F.col("cuts") * F.col("words")) / (2 * block_words))).first()[0] or 1)
    own = F.pmod(F.xxhash64("word"), "cuts")
    each = F.explode(F.sequence(F.lit(0), F.col("cuts").cast("int") - 1)).alias("each")
    rows = rows.join(parts.drop("words"), ["second_half", "part"]).select("*", own.alias("own"), each)
    dealt = lambda indexed, wanted: F.pmod(F.xxhash64("part", indexed.cast("bigint"), wanted.cast("bigint")), F.lit(blocks))
    rows = rows.select("second_half", "word", "n", F.explode(F.array(
        F.struct(F.lit(True).alias("indexed"), dealt(F.col("own"), F.col("each")).alias("block")),
        F.struct(F.lit(False).alias("indexed"), dealt(F.col("each"), F.col("own")).alias("block")))).alias("to"))
    rows = rows.select("second_half", "to.block", "to.indexed", "word", "n")

    def search(table: pa.Table) -> pa.Table:
        words = {True: {}, False: {}}
        for indexed, word, n in zip(*(table[c].to_pylist() for c in ("indexed", "word", "n"))):
            words[indexed][word] = n
        sorted_words, wanted = sorted(words[True]), list(words[False])
        one, other = near_words(sorted_words, wanted, table["second_half"][0].as_py()) if sorted_words and wanted else ([], [])
        near = [sorted_words[i] for i in other]
        return pa.table({"word": pa.array([wanted[i] for i in one], pa.string()), "near": pa.array(near, pa.string()),
                         "near_n": pa.array([words[True][w] for w in near], pa.int64())})

    return rows.groupBy("second_half", "block").applyInArrow(search, "word string, near string, near_n bigint")


def roots(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form`` the last form of its chain: ``word, root``. Forms are much more common than their
    variants, so chains are short and have no rings; each round doubles how far a word looks."""
    found = staged(forms.select("word", F.col("form").alias("root")))
    while True:
        above = found.select(F.col("word").alias("root"), F.col("root").alias("above"))
        further = staged(found.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")))
        found = further.select("word", "root")
        if further.where("moved").isEmpty():
            return found


def variants(words: DataFrame) -> DataFrame:
    """Every word with its main form. ``words`` holds one row in ``word`` for each occurrence.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (words that differ by one letter), ``form`` and ``form_n``, the most
    common of those if it occurs ``MORE_COMMON`` times as often (ties: first in code point order), and ``root``, the form's
    own form and so on, or the word itself. Words below ``SHORTEST`` letters or ``LEAST_COUNT`` occurrences, and NULL,
    take no part.
    """
    vocabulary = staged(words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))
    # a word has few neighbours: fewer than letters of the alphabet times twice its own letters
    near = near_pairs(vocabulary).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("order"), "near")).alias("near"))
    best = F.array_min("near")
    near = near.select("word", F.size("near").cast("bigint").alias("n_near"), best["near"].alias("best"), (-best["order"]).alias("best_n"))
    common = F.col("best_n") >= MORE_COMMON * F.col("n")
    found = staged(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(common, F.col("best")).alias("form"),
        F.when(common, F.col("best_n")).alias("form_n")))
    chained = roots(found.where(F.col("form").isNotNull()))
    return found.join(chained, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``variants`` of the words in ``docs``, counted over all texts."""
    return variants(docs.select(F.explode(runs("text")).alias("word")))
