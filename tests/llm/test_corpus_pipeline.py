"""The corpus pipeline on small tables made up for the test: what each stage should remove is gone, the rest is there."""

import hashlib
import os

import corpus_pipeline
from tests.llm.test_text_operators import documents, prose


def sentences(seed, n):
    return " ".join(prose(seed * 1000 + i, 9).capitalize() + "." for i in range(n))


def written(spark, folder, texts, phrase):
    docs = documents(spark, texts)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("$$$" not in (t or "")), 0) for i, t in enumerate(texts) if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, phrase)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, scratch):
    from tokenizers import Tokenizer
    good = [sentences(i, 12) for i in range(200)]
    junk = ["buy!! $$$ " * (20 + i) for i in range(100)]
    phrase, short = prose(7, 15), prose(902, 45)
    added = [good[0],                                       # 300: an exact copy
             f"{good[1]} {sentences(900, 12)}",             # 301: repeats a document, then goes on
             f"{sentences(901, 6)} {phrase}",               # 302: holds a benchmark phrase
             short, f"{short} more"]                        # 303, 304: near copies without a repeated passage
    written(spark, scratch, [*good, *junk, *added], phrase)
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not rows.keys() & set(range(200, 300)) and 300 not in rows
    assert len(rows.keys() & set(range(200))) >= 198
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    digest = lambda text: hashlib.sha256(" ".join(map(str, library.encode(text, add_special_tokens=False).ids)).encode()).hexdigest()
    assert rows[5]["ids_sha256"] == digest(good[5])
    assert rows[301]["ids_sha256"] == digest(sentences(900, 12))
    assert rows[302]["ids_sha256"] == digest(sentences(901, 6) + " ")
    assert len(rows.keys() & {303, 304}) == 1
    assert all(r["n_tokens"] > 0 for r in rows.values())


def test_empty_tables_give_an_empty_corpus(spark, scratch):
    written(spark, scratch, [None], "")
    whole = spark.read.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{scratch}/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    whole.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []
