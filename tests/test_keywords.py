"""Whole-word keyword matching."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.functions.text import holds_all_words, holds_word, rule_words

MATCH = ["Big DATA!", "#data", "(data)", "data", "DATA", "x data y", "datá", "é data é", "data.\nnext"]
NO_MATCH = ["database", "my_data", "dataé", "data2", "ｄａｔａ", "da​ta", "metadata", "2data", None, ""]


def matches(spark, texts, word):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, text string")
    return [r["m"] for r in df.select(holds_word("text", word).alias("m")).orderBy("i").collect()]


def test_whole_word_cases(spark):
    assert matches(spark, MATCH, "data") == [True] * len(MATCH)
    assert matches(spark, NO_MATCH, "data") == [False] * len(NO_MATCH)


def test_keyword_with_regex_characters(spark):
    assert matches(spark, ["a c++ b", "c++x", "ac++", "cxx", "(c++)"], "C++") == [True, False, False, False, True]


def test_all_words_rule(spark):
    df = spark.createDataFrame([("big data",), ("DATA is BIG",), ("big database",), ("data",)], "text string")
    got = [r["m"] for r in df.select(holds_all_words("text", "Big  DATA").alias("m")).collect()]
    assert got == [True, True, False, False]
    assert rule_words(" b a b ") == ["b", "a"]
    with pytest.raises(ValueError):
        rule_words("  ")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="daDAtTxy _-!é", max_size=12), min_size=1, max_size=8))
def test_ascii_case_does_not_matter(spark, texts):
    lower = matches(spark, texts, "data")
    assert matches(spark, [x.swapcase() for x in texts], "DaTa") == lower
    for text, got in zip(texts, lower):
        low = text.lower()
        want = any(low[i:i + 4] == "data" and (i == 0 or not (low[i - 1].isalnum() or low[i - 1] == "_"))
                   and (i + 4 == len(low) or not (low[i + 4].isalnum() or low[i + 4] == "_"))
                   for i in range(len(low)))
        assert got == want


def test_letters_outside_the_basic_plane_are_letters(spark):
    # Mathematical bold letters and digits and a CJK extension ideograph are letters or digits; an emoji is not.
    texts = ["\U0001D400data", "data\U0001D400", "\U0001D7CEdata", "\U00020000data", "\U0001F600data",
             "data\U0001F600", "\U0001F600 data \U0001D400"]
    assert matches(spark, texts, "data") == [False, False, False, False, True, True, True]
