"""Conversation repair, spelling variants and sharding against plain Python, on rows made up for these tests."""

import collections
import random

import numpy as np
import pytest

from rivulet.llm import conversation_repair, sharding, spelling
from tests.llm import plain

TURNS = "conv_id bigint, turn bigint, role string, text string, rows string, faults string"


def test_cheapest_repair_is_found(spark):
    picked, rows = random.Random(1), []
    texts = ["Yes.", "No!", "Cut off", "", " \t", "Why?", "A last one. "]
    for conv in range(400):
        for turn in range(picked.randint(1, 7)):
            role = picked.choice(["user", "assistant"] if picked.random() < 0.7 else ["user", "assistant", "system", "tool", "", "User"])
            rows.append((conv, picked.choice([turn, turn, turn, 3, None]), role, picked.choice(texts), "x", "y"))
    by_conversation = collections.defaultdict(list)
    for conv, *row in rows:
        by_conversation[conv].append(row[:3])
    turns = spark.createDataFrame(rows, TURNS)
    every = spark.createDataFrame([(c,) for c in [*by_conversation, 1000, 3]], "conv_id bigint")
    report = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.repair_report(turns, every).collect()}
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert report == {c: plain.conversation_report(r) for c, r in by_conversation.items()} | {1000: (0, 0, 0, 0, 0, 0, "", empty)}


def test_repair_reads_nulls_as_blanks_and_keeps_the_turns(spark):
    rows = [(None, 1, "user", "Hi.", "", ""), (None, 2, None, None, "", ""), (None, 3, "assistant", "Hello.", "", ""), (1, None, None, "Well.", "", "")]
    found = {r["conv_id"]: r for r in conversation_repair.repair(spark.createDataFrame(rows, TURNS)).collect()}
    assert [tuple(t) for t in found[None]["repaired"]] == [("user", "Hi."), ("assistant", "Hello.")]
    assert found[None]["faults"] == "-b-" and [e["edit"] for e in found[1]["edits"]] == ["D"]
    none = spark.createDataFrame([], TURNS)
    assert conversation_repair.repair(none).collect() == conversation_repair.repair_report(none, none).collect() == []


def test_a_long_conversation_takes_time_in_proportion():
    picked = random.Random(2)
    rows, faults = ("".join(picked.choices(x, k=50_000)) for x in ("uas-", "---bdt"))
    edits = conversation_repair.cheapest_edits(rows, faults)
    assert [r for e, r, _ in edits if e != "I"] == list(range(50_000))


def made_up_words(seed, n):
    picked = random.Random(seed)
    words = ["".join(picked.choices("abcé", k=picked.randint(7, 10))) for _ in range(n)]
    words += [w[:i] + picked.choice(["", "a", "ab"]) + w[i + 1:] for w in words for i in [picked.randrange(len(w))]]
    return words


@pytest.mark.parametrize("block_words", [7, 20_000])
def test_words_one_letter_apart_are_found(spark, block_words):
    counts = {w: 2 for w in made_up_words(3, 300) if len(w) >= 7} | {"abcabca": 2, "zbcabca": 2, "abcabcz": 2, "øabcabca": 2, "x" * 300: 2, "x" * 301: 2}
    found = spelling.near_pairs(spark.createDataFrame(list(counts.items()), "word string, n bigint"), block_words)
    near = collections.Counter(w for w, _ in {(r["word"], r["near"]) for r in found.collect()})
    assert near == {w: n for w, _, n, *_ in plain.spelling_forms(counts) if n}


def test_spelling_variants_match_plain_python(spark):
    picked, counts = random.Random(4), collections.Counter()
    texts = [None, "", "Ab", "ÀBCDEFG àbcdefg ÀBCDEFG"]
    for word in made_up_words(5, 60):
        texts.append(" ".join([word.upper().replace("É", "é")] + [word] * picked.choice([0, 1, 3, 30, 400])))
    texts += ["accacca " * 400, "accaccb " * 25, "bccaccb " * 2]  # a variant of a variant
    for text in texts:
        counts.update(plain.letter_runs(text))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    columns = ["word", "n", "n_near", "form", "form_n", "root"]
    found = {tuple(r[c] for c in columns) for r in spelling.spelling_variants(docs).collect()}
    assert found == plain.spelling_forms(counts) and any(r[3] for r in found) and any(r[3] != r[5] for r in found if r[3])
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def shards_of(df):
    rows = df.collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = collections.Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    return rows, sizes


def test_shards_are_nearly_equal_and_keep_copies_together(spark):
    picked = random.Random(6)
    texts = ["x" * picked.randint(0, 60) + str(i) for i in range(6000)] + [f"é copy {i % 40}" for i in range(400)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id bigint, text string, place string, shard int")
    rows, sizes = shards_of(sharding.sharded(docs, 4, 0.02))
    assert len(rows) == len(texts) and {r["place"] for r in rows} == {"kept"}
    assert all(r["size"] == len((r["text"] or "").encode()) + 1 for r in rows)
    assert max(sizes.values()) <= 1.04 * sum(sizes.values()) / 4 and sorted(sizes) == [0, 1, 2, 3]
    homes = collections.defaultdict(set)
    for r in rows:
        homes[r["text"]].add(r["shard"])
    assert max(map(len, homes.values())) == 1


def test_a_group_of_copies_larger_than_a_shard_is_cut(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_BYTES", 3000)  # several pieces a shard
    docs = spark.createDataFrame([(i, "the same text" if i % 3 else f"own {i}") for i in range(5000)], "doc_id bigint, text string")
    _, sizes = shards_of(sharding.sharded(docs, 8, 0.005))
    assert max(sizes.values()) - min(sizes.values()) <= 0.011 * sum(sizes.values()) / 8 + 28


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a"), (None, "a"), (2, "b" * 10_000)]])
def test_few_documents_are_sharded_too(spark, rows):
    found, _ = shards_of(sharding.sharded(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert len(found) == len(rows)


def test_counts_below_probes_are_exact(spark):
    keys = [(k, k % 5) for k in range(1000)]
    found = sharding.counted(spark.createDataFrame(keys, "key bigint, size bigint").repartition(7), np.array([0, 10, 500, 2000]))
    assert found.rows.tolist() == [0, 10, 500, 1000] and found.size.tolist() == [0, 20, 1000, 2000]
