"""Whole-word keyword matching on post text.

A word matches when the lower-cased text holds it and the characters on each side are absent or neither a
letter, a digit nor an underscore, by Unicode class. So 'Big DATA!', '#data' and '(data)' hold 'data' while
'database', 'my_data', 'dataé' and 'data2' do not. No other normalisation is applied, and NULL text never
matches. The test runs in the JVM as one regular expression per word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{N}_]"
# What may stand before a word. Java's look-behind would see only half of a character outside the Basic Multilingual
# Plane, so the character before is matched instead; half of one (\p{Cs}) never counts as such.
BEFORE_WORD = r"(?:^|[^\p{L}\p{N}_\p{Cs}])"


def _literal(word: str) -> str:
    """A Java regular expression matching ``word`` literally."""
    return r"\Q" + word.replace(r"\E", r"\E\\E\Q") + r"\E"


def whole_word_pattern(word: str) -> str:
    """Regular expression for ``word`` (lower-cased) as a whole token."""
    return f"{BEFORE_WORD}{_literal(word.lower())}(?!{WORD_CHARACTER})"


def rule_words(rule: str) -> list[str]:
    """The words of a keyword rule: split on white space, lower-cased, repeats removed, order kept."""
    words: list[str] = []
    for w in rule.split():
        if w.lower() not in words:
            words.append(w.lower())
    if not words:
        raise ValueError("a keyword rule needs at least one word")
    return words


def hashtags(text) -> Column:
    """The different hashtags of a text, lower-cased and without their sign; none for NULL.

    A hashtag is a run of letters, digits and underscores after a ``#`` that doesn't follow one of these itself.
    """
    found = F.regexp_extract_all(text, F.lit(f"{BEFORE_WORD}#({WORD_CHARACTER}+)"), F.lit(1))
    return F.array_distinct(F.transform(found, F.lower))


def words(text) -> Column:
    """The different words of a text, lower-cased: its longest runs of letters, digits and underscores; none for NULL."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"({WORD_CHARACTER}+)"), F.lit(1)))


def holds_word(text, word: str) -> Column:
    """True when ``text`` holds ``word`` as a whole token; false for NULL text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.lower(text).rlike(whole_word_pattern(word)), F.lit(False))


def holds_all_words(text, rule: str) -> Column:
    """True when ``text`` holds every word of ``rule``, each as a whole token, in any order."""
    condition = None
    for word in rule_words(rule):
        test = holds_word(text, word)
        condition = test if condition is None else condition & test
    return condition
