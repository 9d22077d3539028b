"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is the set of its five-word shingles, each weighted by how often it occurs there and how rare it is in all
documents. Improved consistent weighted sampling draws shingles so that two documents agree in a draw with the
probability of their weighted Jaccard similarity; documents that agree in all draws of a band become candidates, and
their exact similarity is computed before they are linked. Linked documents form one class.

* Equal texts are one node from the start, however many copies there are.
* In a band every member is compared with its most central one: the member that shares bands with most others, such
  as the original of many edited copies. Two members that are both like it are in one class already. Any other similar
  pair must have made some of the same changes to the central text. Only texts that share one of the rarest changes
  they could have in common are compared, and only if all later ones would be enough to make them alike; no link is
  lost (``compare`` and ``to_look_up`` have the bounds). Changes that a single text made are never looked up.
* Document frequencies are counted over all documents in a table of fixed size, by hash. What a rare shingle's place
  holds on average is subtracted, so only frequent shingles stand out; at any scale those that matter do.
* Two documents are alike if their weighted or their plain Jaccard similarity reaches the threshold. The shingles of a
  large group of copies are frequent for that very reason, and weights alone would push its members apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected
from rivulet.llm.frames import staged
from rivulet.llm.words import BASE, LETTERS_AND_DIGITS, mixed, powers, slices, utf8, words

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 16, 4  # at similarity 0.8 a pair shares a band with probability 0.9998
BUCKETS = 1 << 16
# Weights are rounded to quarter powers of two from one half up, and counted in sixteenths.
LEVELS = 64
HASH_BITS = np.uint64(48)
HASH = np.uint64((1 << 48) - 1)
TOLERANCE = 1e-4  # of sums of weights


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a slice: each text's hash (0 without words), then for its distinct shingles, in order, the text, a 48-bit hash
    and the count. A text of fewer than five words is one shingle."""
    found = words(*utf8(column), LETTERS_AND_DIGITS)
    n = np.bincount(found.text, minlength=len(column))
    place = np.arange(len(found.hash)) - np.repeat(np.cumsum(n) - n, n)
    whole = np.zeros(len(column), np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        power = powers(int(n.max()))[0]
        whole[some] = mixed(np.add.reduceat(found.hash * power[place], (np.cumsum(n) - n)[some]) + n[some].astype(np.uint64))
    size = max(0, len(found.hash) - SHINGLE + 1)
    value = np.zeros(size, np.uint64)
    for k in range(SHINGLE):
        value = value * np.uint64(BASE) + found.hash[k:k + size]
    inside = found.text[:size] == found.text[SHINGLE - 1:]
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    text = np.concatenate([found.text[:size][inside], short]).astype(np.uint64)
    value = np.concatenate([mixed(value[inside]), whole[short]])
    keys, counts = np.unique(text << HASH_BITS | value >> np.uint64(16), return_counts=True)
    return whole.view(np.int64), (keys >> HASH_BITS).astype(np.int64), keys & HASH, counts


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """The weight of a shingle by the top bits of its hash: 1 if it is rare, towards a half the more documents have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, column in slices(batch.column(0)):
                total += np.bincount((shingles(column)[2] >> np.uint64(32)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = (docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))).toPandas()
    counts = np.zeros(BUCKETS)
    counts[found["bucket"]] = found["n"]
    usual = np.median(counts)
    share = np.maximum(counts - usual - 4 * np.sqrt(usual), 0) / max(1, docs.count())
    return 0.5 + 0.5 * np.log1p(1 / (share + 1e-4)) / np.log1p(1e4)


def level_of(hashes: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weight = counts * rarity[(hashes >> np.uint64(32)).astype(np.int64)]
    return np.clip(np.rint(4 * np.log2(weight)) + 4, 0, LEVELS - 1).astype(np.int64)


def weight_of(level: np.ndarray) -> np.ndarray:
    return np.rint(16 * 2.0 ** ((level - 4) / 4))


@lru_cache(maxsize=1)
def draws() -> np.ndarray:
    """The sampling value of every weight level for a pool of random parameters, as whole numbers in the same order.

    For gamma-distributed r and c and uniform b, a weight w is rounded down to y = exp(r * (floor(ln w / r + b) - b));
    the shingle with the least c / (y * exp(r)) is drawn."""
    random = np.random.default_rng(7)
    r, c, b = random.gamma(2, 1, BUCKETS), random.gamma(2, 1, BUCKETS), random.random(BUCKETS)
    log_weight = np.log(weight_of(np.arange(LEVELS)))[:, None]
    value = np.log(c) - r * (np.floor(log_weight / r + b) - b) - r
    return np.exp(np.clip(value, -80, 80)).astype(np.float32).view(np.uint32).astype(np.uint64).ravel() << np.uint64(32)


def bands(text: np.ndarray, hashes: np.ndarray, level: np.ndarray, n: int) -> np.ndarray:
    """A hash for each band of each of n texts; only texts with shingles have meaningful ones."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    row, spread, own = level * BUCKETS, hashes << np.uint64(16), hashes & np.uint64(0xFFFFFFFF)
    factors = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    found = np.zeros((n, BANDS), np.uint64)
    for k, factor in enumerate(factors):
        slot = (spread * factor >> HASH_BITS).astype(np.int64)
        least = np.minimum.reduceat(draws()[row + slot] | own, first)
        band = k // ROWS
        found[text[first], band] = mixed(found[text[first], band] * np.uint64(BASE) + least + np.uint64(k))
    return found.view(np.int64)


def signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id, text_hash, bands`` of every document; the bands are empty where a text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in slices(batch.column(1)):
                whole, text, hashes, counts = shingles(column)
                made = bands(text, hashes, level_of(hashes, counts, rarity), len(column)) if len(text) else np.zeros((len(column), BANDS), np.int64)
                size = np.where(np.bincount(text, minlength=len(column)) > 0, BANDS, 0)
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(made[size > 0].ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(column)), pa.array(whole), lists],
                                                 ["doc_id", "text_hash", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, text_hash bigint, bands array<bigint>")


def profiles(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``node, profile``: the shingles of each text (32 bits of their hashes, in order) and their weight levels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in slices(batch.column(1)):
                _, text, hashes, counts = shingles(column)
                level = level_of(hashes, counts, rarity).astype(np.uint8)
                short = (hashes >> np.uint64(16)).astype(np.uint32)
                ends = np.searchsorted(text, np.arange(len(column) + 1))
                made = [short[a:b].tobytes() + level[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(column)), pa.array(made, pa.binary())], ["node", "profile"])

    return texts.mapInArrow(run, "node bigint, profile binary")


def unpacked(profile: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and the weights in a profile."""
    n = len(profile) // 5
    return np.frombuffer(profile, np.uint32, n), weight_of(np.frombuffer(profile, np.uint8, n, 4 * n).astype(np.int64))


def similarity(one: bytes, other: bytes) -> float:
    """The greater of the weighted and the plain Jaccard similarity of two profiles."""
    (a, wa), (b, wb) = unpacked(one), unpacked(other)
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = b[at] == a
    shared, least, most = int(both.sum()), np.minimum(wa[both], wb[at[both]]).sum(), wa.sum() + wb.sum()
    return max(least / (most - least), shared / (len(a) + len(b) - shared))


class Comparison(NamedTuple):
    """How a text differs from a central one. The lists and the rows of ``amounts`` are by weight and by plain count."""
    alike: bool
    changes: np.ndarray  # the hashes of shingles added or removed, each with its direction
    amounts: np.ndarray
    cost: list[float]
    excess: list[float]


def compare(centre: bytes, text: bytes, similar: float) -> Comparison:
    """Compare a text with a central one.

    With t = similar / (1 + similar), two texts are alike if what they share is at least t of their sizes added up. For
    a text that adds A to a centre of size C and takes R away, let cost = t * A + (1 - t) * R and excess = cost -
    (1 - 2 * t) * C. It is like the centre if its excess is at most 0, and like another text x if both share changes of
    at least cost(x) + excess.
    """
    (a, wa), (b, wb) = unpacked(centre), unpacked(text)
    hashes = np.union1d(a, b)
    weights = np.zeros((2, len(hashes)))
    weights[0, np.searchsorted(hashes, a)], weights[1, np.searchsorted(hashes, b)] = wa, wb
    changed = np.flatnonzero(weights[0] != weights[1])
    removed = weights[0, changed] > weights[1, changed]
    t, amounts, cost, excess = similar / (1 + similar), [], [], []
    for before, after in (weights, np.sign(weights)):
        change = np.abs(after - before)[changed]
        amounts.append(change)
        cost.append(t * change[~removed].sum() + (1 - t) * change[removed].sum())
        excess.append(cost[-1] - (1 - 2 * t) * before.sum())
    return Comparison(min(excess) <= TOLERANCE, hashes[changed].astype(np.uint64) << np.uint64(1) | removed.astype(np.uint64),
                      np.array(amounts), cost, excess)


def to_look_up(alike: bool, amounts: np.ndarray, removed: np.ndarray, cost: list[float], excess: list[float], similar: float) -> tuple[int, int]:
    """How many of a text's changes to look up for partners at least as far from the centre, and at most as far from it.

    The changes are those that other texts made too, in an order common to all texts. If the last ones add up to less
    than two similar texts must share, then one of the others is shared. The text nearer to the centre must share its
    cost and the excess of the other one. As its cost includes what is shared, the farther one must make up for its
    own excess by 1 - t of the shared additions and t of the shared removals.
    """
    t, near, far = similar / (1 + similar), 0, 0
    for k in (0, 1):
        left = np.cumsum(amounts[k][::-1])
        gain = np.cumsum((amounts[k] * np.where(removed, t, 1 - t))[::-1])
        # The partner isn't like the centre: its excess is above 0, by a fraction far above the tolerance.
        near = max(near, int((left > cost[k] + TOLERANCE if alike else left >= cost[k] + excess[k] - TOLERANCE).sum()))
        far = max(far, 0 if alike else int((gain >= excess[k] - TOLERANCE).sum()))
    return near, far


def with_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    side = lambda name: profiles.select(F.col("node").alias(name), F.col("profile").alias(f"of_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "of_a", "of_b")


def links(pairs: DataFrame, profiles: DataFrame, similar: float) -> DataFrame:
    """The pairs ``a, b`` whose similarity reaches ``similar``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [similarity(x.as_py(), y.as_py()) >= similar for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return with_profiles(pairs, profiles).mapInArrow(run, "a bigint, b bigint")


def comparisons(pairs: DataFrame, profiles: DataFrame, similar: float) -> DataFrame:
    """``compare`` for pairs of a central text ``a`` and another text ``b``.

    Changes are hashed together with ``a``. Each has its amount by weight, whether it counts plainly, and whether it is
    a removal in one number. They are left out where even all of them are too few to share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, of_a, of_b in zip(*(column.to_pylist() for column in batch.columns)):
                found = compare(of_a, of_b, similar)
                removed = (found.changes & np.uint64(1)).astype(np.int64)
                some = slice(None) if any(to_look_up(found.alike, found.amounts, removed > 0, found.cost, found.excess, similar)) else slice(0)
                salt = np.uint64(a * BASE % (1 << 64))
                packed = found.amounts[0].astype(np.int64) << 2 | found.amounts[1].astype(np.int64) << 1 | removed
                rows.append((a, b, found.alike, mixed(found.changes + salt).view(np.int64)[some], packed[some], found.cost, found.excess))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    number, several = pa.int64(), pa.list_(pa.float64())
    schema = pa.schema({"a": number, "b": number, "alike": pa.bool_(), "changes": pa.list_(number), "amounts": pa.list_(number),
                        "cost": several, "excess": several})
    return with_profiles(pairs, profiles).mapInArrow(run, "a bigint, b bigint, alike boolean, changes array<bigint>, amounts array<bigint>, "
                                                          "cost array<double>, excess array<double>")


def common_changes(compared: DataFrame, similar: float) -> DataFrame:
    """``b, alike, cost, excess, near, far`` of compared texts: the changes to look up among those that other texts made
    too, the rarest first. Each comes with the sum of it and all later ones, by weight and by plain count."""
    listed = (compared.select("a", "b", F.explode(F.arrays_zip("changes", "amounts")).alias("c"))
              .select("a", "b", F.col("c.changes").alias("change"), F.col("c.amounts").alias("amount")))
    often = staged(listed.groupBy("change").agg(F.count("*").alias("n")).where("n > 1"), "change")
    common = (listed.join(often, "change").groupBy("a", "b")
              .agg(F.sort_array(F.collect_list(F.struct("n", "change", "amount"))).alias("c"))
              .select("a", "b", F.col("c.change").alias("changes"), F.col("c.amount").alias("amounts")))
    rows = compared.select("a", "b", "alike", "cost", "excess").join(common, ["a", "b"]).drop("a")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[tuple[np.ndarray, ...]]] = [[], []]
            for alike, cost, excess, changes, packed in zip(*(batch.column(c) for c in ("alike", "cost", "excess", "changes", "amounts"))):
                changes, packed = changes.values.to_numpy(), packed.values.to_numpy()
                amounts = np.array([packed >> 2, packed >> 1 & 1], float)
                left = np.cumsum(amounts[:, ::-1], axis=1)[:, ::-1]
                for side, n in zip(found, to_look_up(alike.as_py(), amounts, packed & 1 > 0, cost.as_py(), excess.as_py(), similar)):
                    side.append((changes[:n], left[0, :n], left[1, :n]))
            lists = []
            for side in found:
                offsets = np.cumsum([0, *(len(x[0]) for x in side)]).astype(np.int32)
                columns = [pa.array(np.concatenate(c)) for c in zip(*side)] if side else [pa.array([], t) for t in (pa.int64(), pa.float64(), pa.float64())]
                lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["change", "weight", "n"])))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("b", "alike", "cost", "excess")), *lists],
                                             ["b", "alike", "cost", "excess", "near", "far"])

    looked_up = "array<struct<change: bigint, weight: double, n: double>>"
    return rows.mapInArrow(run, f"b bigint, alike boolean, cost array<double>, excess array<double>, near {looked_up}, far {looked_up}")


def shared_bands(marked: DataFrame) -> DataFrame:
    """``band, node, size, central`` for every text of a band that another text has too: the band's size, and the sizes
    of all bands of the text added up."""
    banded = marked.select(F.explode("bands").alias("band"), F.col("text_hash").alias("node")).distinct()
    size = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    banded = staged(banded.join(staged(size, "band"), "band"), "band", "node")
    central = staged(banded.groupBy("node").agg(F.sum("size").alias("central")), "node")
    return staged(banded.join(central, "node"), "band", "node")


def sharing_changes(changed: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of texts that may be alike although one of them isn't like their central text.

    The first change that two texts share is looked up by both, and all they share comes from there on."""
    near = (changed.select(F.explode("near").alias("x"), F.col("b").alias("a"), "cost", F.col("alike").alias("inner"), F.col("excess").alias("excess_a"))
            .withColumn("change", F.col("x.change")))
    far = changed.select(F.explode("far").alias("y"), "b", "excess").withColumn("change", F.col("y.change"))
    # Of two texts that are both unlike their centre, the nearer one is looked up in the near list alone.
    enough = " or ".join(f"(inner or excess_a[{k}] <= excess[{k}]) and cost[{k}] + excess[{k}] <= least(x.{of}, y.{of}) + {TOLERANCE}"
                         for k, of in enumerate(("weight", "n")))
    pairs = near.join(far, "change").where(f"a != b and ({enough})")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked_texts(banded: DataFrame, profiles: DataFrame, similar: float) -> DataFrame:
    """``node, root`` for every text that is linked to another one."""
    centre = banded.groupBy("band").agg(F.max(F.struct("central", "node"))["node"].alias("a"))
    pairs = banded.join(staged(centre, "band"), "band").where("node != a").select("a", F.col("node").alias("b")).distinct()
    compared = staged(comparisons(staged(pairs, "a", "b"), profiles, similar), "a", "b")
    others = links(staged(sharing_changes(staged(common_changes(compared, similar))), "a", "b"), profiles, similar)
    return connected(compared.where("alike").select("a", "b").union(others))


def near_duplicate_classes(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id, class_id`` for every document; a class is named by its smallest document id.

    Documents without words (NULL and empty texts too) are alone in their classes. Rows that repeat a document are
    copies of it. Documents without an id take part, but don't name a class unless all of it lacks ids.
    """
    rarity = document_frequencies(docs)
    marked = staged(signatures(docs, rarity), "text_hash")
    banded = shared_bands(marked)
    first = marked.groupBy(F.col("text_hash").alias("node")).agg(F.min("doc_id").alias("doc_id"))
    chosen = staged(first.join(banded.select("node").distinct(), "node"), "doc_id").hint("shuffle_hash")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("node", "text")
    roots = linked_texts(banded, staged(profiles(texts, rarity), "node"), similar)

    member = marked.select("doc_id", "text_hash", F.when(F.size("bands") > 0, F.col("text_hash")).alias("node"))
    member = member.join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    names = staged(member.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id")), "root")
    return member.join(names, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` with only the smallest document id of each near-duplicate class. Rows that share an id stay together."""
    gone = near_duplicate_classes(docs, similar).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(staged(gone, "doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
