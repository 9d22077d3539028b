"""BPE encoding and decoding with a public vocabulary of lower-case words.

A word is merged pair by pair: always the adjacent pair of lowest rank, the leftmost of equals. A segment tree over
the ranks of all adjacent pairs has that pair at its root; a merge updates three leaves and their ancestors, so each
costs the logarithm of the word's length. ``SegmentTree`` does one word, ``merge_words`` many words at once with one
NumPy step for each merge. Words recur, so each task keeps the encodings of recent ones.

The vocabulary file is read in every worker from its text, which the job ships along (a few MB).
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rivulet.llm.words import slices

NONE = np.iinfo(np.int64).max
# Words of more symbols than this are merged one by one; an array row for each would waste memory.
LONG = 64
# Words merged at once: few enough for their arrays to stay in the processor's cache.
TOGETHER = 4_000
# A task keeps the encodings of at least this many recent chunks, and at most twice as many.
REMEMBERED = 100_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class SegmentTree:
    """The least of a row of values, with its leftmost position, under point updates."""

    def __init__(self, values: list[int]):
        self.width = 1 << max(0, len(values) - 1).bit_length()
        self.least = [(NONE, 0)] * self.width + [(v, i) for i, v in enumerate(values)]
        self.least += [(NONE, 0)] * (2 * self.width - len(self.least))
        for node in range(self.width - 1, 0, -1):
            self.least[node] = min(self.least[2 * node], self.least[2 * node + 1])

    def root(self) -> tuple[int, int]:
        return self.least[1]

    def set(self, at: int, value: int) -> None:
        node = at + self.width
        self.least[node] = (value, at)
        while node > 1:
            node //= 2
            self.least[node] = min(self.least[2 * node], self.least[2 * node + 1])


class Vocabulary:
    """Token ids, merge ranks and the splitting rules of one tokenizer file."""

    def __init__(self, text: str):
        file = json.loads(text)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        token = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
        self.token = [token.get(i, "").encode() for i in range(max(token) + 1)]
        self.decimal = [b"%d" % i for i in range(len(self.token))]
        special = sorted((t["content"] for t in file["added_tokens"]), key=len, reverse=True)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([self.ids[a + b] for a, b in merges], np.int64)
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in merges], np.int64)
        self.rank_of = dict(zip(pairs[::-1].tolist(), range(len(merges) - 1, -1, -1)))
        self.pairs, first = np.unique(pairs, return_index=True)
        self.ranks = first.astype(np.int64)
        alphabet = byte_alphabet()
        self.inner = np.array([self.ids[c] for c in alphabet], np.int64)
        self.last = np.array([self.ids[c + self.end] for c in alphabet], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids; NONE where the pair doesn't merge or an id is negative."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)


def merge_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """The token ids of one word, with one segment tree."""
    ids = [*vocabulary.inner[list(word[:-1])].tolist(), int(vocabulary.last[word[-1]])]
    rank = lambda i, j: vocabulary.rank_of.get(ids[i] << 32 | ids[j], NONE) if i >= 0 and j < len(ids) else NONE
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids)))
    tree = SegmentTree([rank(i, i + 1) for i in range(len(ids))])
    while (best := tree.root())[0] != NONE:
        i, j = best[1], after[best[1]]
        ids[i], ids[j] = int(vocabulary.merged[best[0]]), -1
        after[i], before[after[j]] = after[j], i
        tree.set(j, NONE)
        tree.set(i, rank(i, after[i]))
        if before[i] >= 0:
            tree.set(before[i], rank(before[i], i))
    return [x for x in ids if x >= 0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """The token ids of many short words: row r of each array belongs to word r, and each step merges one pair in each
    word that still has one. A tree node holds rank * width + position, so the least is the leftmost lowest rank."""
    size = np.array([len(w) for w in words])
    n, width = len(words), 1 << max(1, int(size.max() - 1).bit_length())
    ids = np.full((n, width + 1), -1, np.int64)
    inside = np.arange(width + 1) < size[:, None]
    ids[inside] = vocabulary.inner[np.frombuffer(b"".join(words), np.uint8)]
    ids[np.arange(n), size - 1] = vocabulary.last[[w[-1] for w in words]]
    after = np.tile(np.arange(1, width + 2), (n, 1))
    after[~inside | (after >= size[:, None])] = width
    before = np.tile(np.arange(-1, width), (n, 1))
    place = np.arange(width)
    coded = lambda rank, at: np.where(rank == NONE, NONE, rank * width + at)
    tree = np.full((n, 2 * width), NONE, np.int64)
    tree[:, width:] = coded(vocabulary.rank(ids[:, :-1], ids[:, 1:]), place)
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    rows = np.arange(n)
    while len(rows := rows[tree[rows, 1] != NONE]):
        rank, i = np.divmod(tree[rows, 1], width)
        j = after[rows, i]
        k = after[rows, j]
        ids[rows, i], ids[rows, j] = vocabulary.merged[rank], -1
        after[rows, i], before[rows, k] = k, i
        p = before[rows, i]
        tree[rows, width + j] = NONE
        tree[rows, width + i] = coded(vocabulary.rank(ids[rows, i], ids[rows, k]), i)
        some = p >= 0
        left, at = rows[some], p[some]
        tree[left, width + at] = coded(vocabulary.rank(ids[left, at], ids[left, i[some]]), at)
        for own, node in ((rows, width + j), (rows, width + i), (left, width + at)):
            while node[:1].size and node[0] > 1:
                node = node >> 1
                tree[own, node] = np.minimum(tree[own, 2 * node], tree[own, 2 * node + 1])
    kept = ids >= 0
    flat = ids[kept].tolist()
    ends = kept.sum(axis=1).cumsum().tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes and decodes texts; chunks between white space are encoded once and kept."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, tuple[bytes, bytes]] = {}  # ids and decoded text by chunk
        self.older: dict[str, tuple[bytes, bytes]] = {}

    def forget(self) -> None:
        """Free the memory of remembered chunks, as the worker lives on after the task."""
        self.known, self.older = {}, {}

    def chunks(self, text: str) -> list[str]:
        """The text in lower case, composed, and cut at white space; special tokens stand alone, as bytes."""
        found: list[str] = []
        parts = self.vocabulary.special_split.split(text) if self.vocabulary.special_split else [text]
        for n, part in enumerate(parts):
            if n % 2:
                found.append("\0" + part)  # no chunk of text has a zero character before a special token
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            if any(c in part for c in "\x1c\x1d\x1e\x1f"):  # str.split() also cuts here
                found += [c for c in regex.split(r"\p{White_Space}+", part) if c]
            else:
                found += part.split()
        return found

    def learn(self, chunks: set[str]) -> None:
        """Encode new chunks: split them into words, merge each distinct word, and join what comes out."""
        vocabulary = self.vocabulary
        special = {c for c in chunks if c[0] == "\0" and c[1:] in vocabulary.special}
        split = {c: [w.encode() for w in vocabulary.pieces.findall(c)] for c in chunks - special}
        merged: dict[bytes, list[int]] = {}
        by_width: dict[int, list[bytes]] = {}
        for word in {w for words in split.values() for w in words}:
            if len(word) > LONG:
                merged[word] = merge_word(word, vocabulary)
            else:
                by_width.setdefault((len(word) - 1).bit_length(), []).append(word)
        for words in by_width.values():
            for at in range(0, len(words), TOGETHER):
                part = words[at:at + TOGETHER]
                merged.update(zip(part, merge_words(part, vocabulary)))
        token, decimal = vocabulary.token, vocabulary.decimal
        for chunk, words in split.items():
            ids = merged[words[0]] if len(words) == 1 else [i for w in words for i in merged[w]]
            self.known[chunk] = b" ".join([decimal[i] for i in ids]), b" ".join([token[i] for i in ids])
        for chunk in special:
            i = vocabulary.special[chunk[1:]]
            self.known[chunk] = decimal[i], token[i]

    def __call__(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids in decimal and the text decoded from them, both with single spaces between tokens.

        The decoder of this vocabulary puts a space between tokens, so decoding works chunk by chunk."""
        cut = [self.chunks(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        new = set().union(*cut).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((chunk, self.older[chunk]) for chunk in again)
        self.learn(new - again)
        for chunks in cut:
            ids, decoded = zip(*map(self.known.__getitem__, chunks)) if chunks else ((), ())
            yield b" ".join(ids), b" ".join(decoded)


@lru_cache(maxsize=1)
def encoder(vocabulary_text: str) -> Encoder:
    return Encoder(Vocabulary(vocabulary_text))


def encode(docs: DataFrame, vocabulary_path: str, keep_text: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns the columns of ``docs`` other than the text, with ``n_tokens`` and SHA-256 digests of the ids (decimal, one
    space between) and of the decoded text; with ``keep_text`` also ``token_ids`` and ``decoded``. A NULL text is
    empty, and an empty text has no tokens. Columns of ``docs`` named like a new one are replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    new = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    if keep_text:
        new |= {"token_ids": "array<int>", "decoded": "string"}
    other = [c for c in docs.columns if c != "text" and c not in new]
    docs = docs.select(*other, "text")
    schema = StructType([docs.schema[c] for c in other] + StructType.fromDDL(", ".join(f"{c} {t}" for c, t in new.items())).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder(vocabulary.value)
        for batch in batches:
            for at, texts in slices(batch.column(len(other))):
                rows = []
                for ids, decoded in encoded(texts.to_pylist()):
                    row = [ids.count(b" ") + 1 if ids else 0, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()]
                    rows.append(row + [np.array(ids.split(), np.int32), decoded.decode()] if keep_text else row)
                kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
                made = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                kept = [batch.column(i).slice(at, len(texts)) for i in range(len(other))]
                yield pa.RecordBatch.from_arrays(kept + made, [*other, *new])
        encoded.forget()

    return docs.mapInArrow(run, schema)
