"""The text operators on small rows made up for these tests, against brute force, round trips and held-out labels."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import (bpe, chat, decontaminate, line_dedup, near_duplicates, ngram_model, pii, quality, toxicity,
                         vector_search)

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string")


def prose(seed, n):
    picked = random.Random(seed)
    return " ".join("".join(picked.choices("aeioulnrst", k=picked.randint(2, 8))) for _ in range(n))


def test_vector_search_matches_brute_force(spark):
    picked = np.random.default_rng(1)
    vectors = {i: picked.normal(0, .3, 8).tolist() for i in range(120)} | {7: None, 8: [], 9: [float("nan")] * 8, 11: [0.5] * 8, 12: [0.5] * 8}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items() if v and np.isfinite(v).all()}
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(order)}
    assert {tuple(r) for r in vector_search.top_k(rows, rows.where("vec_id % 10 = 0"), 5).collect()} == want
    assert vector_search.top_k(rows.limit(0), rows.limit(0), 5).collect() == []


def test_personal_data_matches_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    digits = lambda t: re.sub("[^0-9]", "", t)
    valid = {"email": lambda t: True, "ip": lambda t: all(int(p) < 256 for p in t.split(".")),
             "card": lambda t: 13 <= len(digits(t)) <= 19 and pii.luhn(digits(t)), "phone": lambda t: 9 <= len(digits(t)) <= 15}
    automaton, picked = pii.anchors(), random.Random(2)
    for _ in range(5000):
        text = "".join(picked.choices(["1", "40", "256", ".", "-", " ", "+", "@", "a", "b.c", "(", "é", "4111111111111111", "\n"], k=12))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])]
        assert [s for s in pii.find(text, automaton) if s[0] in patterns] == want


def test_repeated_passages_stay_once(spark):
    passage = "one\ntwo\nthree\nfour"
    texts = [f"a\n{passage}", f"{passage}\nb", "two\nthree", None, "", passage]
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i]["text"] for i in range(6)] == [f"a\n{passage}", "b", "two\nthree", None, "", ""]
    assert rows[1]["n_chars"] == 1 and rows[1]["spans"] == "kept"
    left = line_dedup.remove_repeated_lines(documents(spark, texts), drop_emptied=True).collect()
    assert sorted(r["doc_id"] for r in left) == [0, 1, 2, 3, 4]  # what was empty before stays


def test_repeated_passages_inside_long_lines_stay_once(spark):
    passage, long = "The first one here. Second one there! Third one, too?", prose(8, 50)
    texts = [f"It starts. {passage} It ends.", f"Another start. {passage}", f"{passage} Another end.\nlast", f"One\nMore so. {passage}\nlast\n",
             long, f"head\n{long}\ntail", "By J. R. R. One", "Of J. R. R. Two", "他说。第一句话。第二句话！第三句话？完了", "我说。第一句话。第二句话！第三句话？"]
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(10)] == [texts[0], "Another start.", "Another end.\nlast", "One\nMore so.\nlast\n", long, "head\ntail",
                                            *texts[6:9], "我说。"]


def test_language_model_sums_to_one_and_beats_word_counts(spark):
    docs = documents(spark, [prose(i % 7, 60) for i in range(40)] + [None, ""])
    scored = {r["doc_id"]: r for r in ngram_model.train_and_score(docs, docs["doc_id"] % 5 == 1).collect()}
    assert len(scored) == 42 and scored[40]["n_tokens"] == 1
    held_out = [r for r in scored.values() if r["held_out"] and r["n_tokens"] > 1]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    two = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "doc_id bigint, text string")  # of one word each
    model = ngram_model.train(two.where("doc_id < 3"))
    chances = {r["doc_id"]: 10 ** r["score"] for r in ngram_model.score(two, model).collect()}
    assert chances[1] == chances[2] > chances[3] > 0


def test_index_finds_every_pattern():
    picked = random.Random(3)
    for _ in range(60):
        text = picked.choices(range(1, 5), k=picked.randint(1, 50))
        patterns = [picked.choices(range(1, 6), k=picked.randint(1, 4)) for _ in range(10)]
        table = np.array([[0] * (4 - len(p)) + p for p in patterns])
        index = decontaminate.FMIndex(np.array(text))
        for p, low, high in zip(patterns, *index.search(table, np.array([len(p) for p in patterns]))):
            assert sorted(index.locate(np.arange(low, high))) == [i for i in range(len(text)) if text[i:i + len(p)] == p]


def test_benchmark_phrases_are_cut(spark):
    item = prose(1, 20)
    docs = documents(spark, [f"before {item} after", prose(2, 30), None, item, f"{prose(3, 900)} {item}"])
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id bigint, text string")
    kept = {r["doc_id"]: r["text"] for r in decontaminate.decontaminate(docs, benchmark).collect()}
    assert kept == {0: "before  after", 1: prose(2, 30), 2: None, 4: f"{prose(3, 900)} {item}"}


def test_quality_learns_from_both_views(spark):
    docs = documents(spark, [prose(i, 50) if i % 3 else "buy!! $$$ " * 30 for i in range(300)] + [None])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)], "doc_id bigint, quality int")
    assert {r["doc_id"] for r in quality.keep_good(docs, labels).collect()} - {300} == {i for i in range(300) if i % 3}


def test_quality_without_labels_or_metadata(spark):
    docs = documents(spark, [prose(1, 20), "", None]).withColumns({c: F.lit(None).cast("string") for c in ("source", "lang")})
    none = spark.createDataFrame([(None, 1), (0, None)], "doc_id bigint, quality int")
    assert [r["quality_score"] for r in quality.scored(docs, quality.train(docs, none)).collect()] == [0.5] * 3
    assert quality.keep_good(docs.limit(0), none).collect() == []
    some = spark.createDataFrame([(0, 1), (1, 0), (1, 0)], "doc_id bigint, quality int")
    assert 0 in {r["doc_id"] for r in quality.keep_good(docs, some).collect()}


def test_cut_offs_come_from_the_whole_pool(spark):
    docs = documents(spark, [prose(i, 5 + i) for i in range(200)])
    pool = quality.featured(docs).withColumn("dice", F.rand(1))
    by_length = [np.eye(n)[0] for n in (quality.FIGURES[0] + quality.WORDS + 1, quality.FIGURES[1] + quality.SOURCES + quality.LANGUAGES + 1)]
    by_length[0][-1], by_length[1][-1] = -np.log(100), -np.log(500)
    assert quality.score_counts(pool, by_length).sum(axis=1).tolist() == [200, 200]
    (_, of_content), (_, of_page) = quality.surest(pool, by_length, 0.2, 0.5, 1000)
    for given in (of_content, of_page):
        assert abs((given == 1).sum() - 20) <= 3 and abs((given == 0).sum() - 20) <= 3
    assert sum(len(given) for _, given in quality.surest(pool, by_length, 0.2, 0.5, 10)) < 40


def test_misspelled_terms_are_found():
    automaton = toxicity.Automaton.of(["rascal", "boor"])  # mild stand-ins
    import pyarrow as pa
    texts = pa.array(["a rascal", "a rasscal", "a r@scal!", "a boar", 'he said "rascal" again', "", "radical"], pa.large_string())
    found = toxicity.hits(texts, automaton, np.zeros(0, np.uint64))[0].tolist()
    assert found == [1, toxicity.MISSPELLED, toxicity.MISSPELLED, 0, toxicity.QUOTED, 0, 0]


def test_rarer_terms_are_learned_too(spark):
    terms = sorted({prose(i, 1) + "zq" for i in range(400)})  # made up for this test
    rows = [(" ".join(f"{before} {t}" for t in terms), 1) for before in "abcde"] + [(prose(9, 50), 0)] * 20
    assert len(terms) > 200 and sorted(toxicity.lexicon_terms(spark.createDataFrame(rows, "text string, toxic int"))) == terms


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, picked = Tokenizer.from_file(path), random.Random(4)
    texts = ["", None, "Hello <|endoftext|>é", "ΑΣ İ", "x" * 500, "a\x1cb"] + ["".join(picked.choices("abcdethéñ ß'!1漢\n　ΣI🙂", k=60)) for _ in range(200)]
    for row in bpe.encode(documents(spark, texts), path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_reply_trees_become_conversations(spark):
    rows = [(1, 0, None, "user", r"\### a: </turn>", 0.0), (1, 1, 0, "assistant", "low", 0.1), (1, 2, 0, "assistant", "high", 0.9),
            (1, 3, 2, "user", None, 0.5)]  # chat turns made up for this test
    messages = spark.createDataFrame(rows, "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double")
    chats = chat.format_paths(chat.best_paths(messages))
    found = chats.select("rank", chat.parse(chats["formatted"]).alias("turns"), chat.loss_text(chats["formatted"], chats["loss_spans"]).alias("loss"))
    best, other = found.orderBy("rank").collect()
    assert [tuple(t) for t in best["turns"]] == [("user", r"\### a: </turn>"), ("assistant", "high"), ("user", "")]
    assert (best["loss"], other["loss"]) == ("high", "low")


def test_a_conversation_without_an_id_is_kept(spark):
    rows = [(c, n, "assistant", f"{c} {n}") for c in (None, 1) for n in range(4)]  # chat turns made up for this test
    found = chat.best_paths(chat.linear_replies(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")))
    assert {r["conv_id"]: [t["text"] for t in r["turns"]] for r in found.collect()} == {c: [f"{c} {n}" for n in range(4)] for c in (None, 1)}


@pytest.mark.parametrize("copies", [40])
def test_near_duplicates_share_a_class(spark, copies):
    base = prose(5, 200).split()
    edited = [" ".join(base[:i * 4] + ["new"] + base[i * 4 + 1:]) for i in range(copies)]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(
        documents(spark, [" ".join(base), *edited, prose(6, 200), None, "", "one two", "one two"])).collect()}
    n = copies + 1
    assert [found[i] for i in range(n)] == [0] * n
    assert [found[n + i] for i in range(5)] == [n, n + 1, n + 2, n + 3, n + 3]


def test_similar_texts_share_a_change_that_is_looked_up():
    picked, profile = random.Random(5), lambda shingles: (
        np.array(sorted(shingles), np.uint32).tobytes() + np.array([shingles[s] for s in sorted(shingles)], np.uint8).tobytes())
    seen = 0
    for _ in range(4000):
        size = picked.choice([5, 10, 30])
        centre = {s: picked.choice([4, 4, 4, 8, 3]) for s in range(size)}
        change = picked.choices(range(size + size // 2), k=size // 3)
        texts = []
        for _ in range(2):  # both make most of the same changes
            text = dict(centre)
            for s in change + picked.choices(range(2 * size), k=picked.randint(0, size // 5)):
                if picked.random() < 0.85:
                    text[s] = picked.choice([4, 8]) if text.pop(s, None) is None or picked.random() < 0.2 else 0
            texts.append(profile({s: w for s, w in text.items() if w}))
        if near_duplicates.similarity(*texts) < 0.8:
            continue
        compared = sorted((near_duplicates.compare(profile(centre), t, 0.8) for t in texts), key=lambda c: c.alike, reverse=True)
        if all(c.alike for c in compared):
            continue
        seen += 1
        common = set(compared[0].changes.tolist()) & set(compared[1].changes.tolist())
        common |= {c for x in compared for c in x.changes.tolist() if picked.random() < 0.5}  # made by other texts too
        order = {c: picked.random() for c in sorted(common)}
        sides = []
        for x in compared:
            at = sorted((i for i, c in enumerate(x.changes.tolist()) if c in common), key=lambda i: order[x.changes.tolist()[i]])
            changes, amounts = x.changes[at], x.amounts[:, at]
            left = np.cumsum(amounts[:, ::-1], axis=1)[:, ::-1]
            sides.append([{c: left[:, i] for i, c in enumerate(changes[:n].tolist())} for n in
                          near_duplicates.to_look_up(x.alike, amounts, changes & np.uint64(1) > 0, x.cost, x.excess, 0.8)])
        assert any((x.alike or x.excess[k] <= y.excess[k]) and
                   x.cost[k] + y.excess[k] <= min(near[c][k], far[c][k]) + near_duplicates.TOLERANCE
                   for (x, (near, _)), (y, (_, far)) in (zip(compared, sides), zip(compared[::-1], sides[::-1]))
                   for c in near.keys() & far.keys() for k in (0, 1))
    assert seen > 100
