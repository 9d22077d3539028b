"""Personal data: find where a text holds it, and mask it.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs before digits, digits, ``://`` and words that
announce an identifier. Around each anchor a local parser expands to the whole value and validates it:

* ``email``: the characters before the at-sign and a domain of two or more labels after it;
* ``ip``: four numbers of at most 255, joined by points;
* ``card``: 13 to 19 digits, single blanks or hyphens allowed between them, whose Luhn sum is right;
* ``phone``: a plus sign and 9 to 15 digits;
* ``login``: an address with user name and password before its host;
* ``account``: the identifier that follows a cue such as ``iban``, ``account`` or ``token``; it holds a digit.

Each value is found once per kind, leftmost first; a candidate that fails its validation is dropped as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rivulet.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "login", "account")
CUES = ("account", "acct", "api_key", "api key", "iban", "passport", "password", "secret", "ssn", "token")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
SCHEME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9 ().-]*")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[^\s/]+")
IDENTIFIER = re.compile(r"""[\s:=#"']{1,6}((?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{6,})""")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def anchors() -> ahocorasick.Automaton:
    """The automaton; its values say which parser an anchor calls."""
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("number", 1))
        automaton.add_word("+" + digit, ("phone", 2))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(form, ("account", len(form)))
    automaton.add_word("@", ("email", 1))
    automaton.add_word("://", ("login", 3))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the digits, every second from the right doubled (and its digits added), sum to a multiple of ten."""
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """The addresses and cards in a stretch of digits, blanks, points, brackets and hyphens."""
    for chain in DOTTED.finditer(text, start, end):
        at, parts = chain.start(), chain[0].split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            size = sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield "ip", at, at + size
            at += size + 1
    for chain in DIGITS.finditer(text, start, end):
        digits = NOT_DIGIT.sub("", chain[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *chain.span()


def find(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All spans of a text as (kind, start, end) in code points, end exclusive, by kind and start."""
    found: list[Span] = []
    done = dict.fromkeys(("number", "phone", "email", "login", "account"), 0)  # how far each parser has read
    for last, (kind, size) in automaton.iter(text):
        at = last + 1 - size
        if at < done[kind]:
            continue
        if kind == "number":
            done[kind] = NUMBERS.match(text, at).end()
            found += numbers(text, at, done[kind])
        elif kind == "phone":
            if match := PHONE.match(text, at):
                done[kind] = match.end()
                if 9 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
                    found.append(("phone", *match.span()))
        elif kind == "email":
            before = text[done[kind]:at]
            name = len(before) - len(before.rstrip(LOCAL))
            match = DOMAIN.match(text, at + 1)
            done[kind] = match.end() if name and match else at + 1
            if name and match:
                found.append(("email", at - name, match.end()))
        elif kind == "login":
            before = text[max(done[kind], at - 20):at]
            if match := LOGIN.match(text, at):
                found.append(("login", at - len(before) + len(before.rstrip(SCHEME)), match.end()))
                done[kind] = match.end()
        elif match := IDENTIFIER.match(text, last + 1):
            found.append(("account", *match.span(1)))
            done[kind] = match.end()
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def mask(text: str, spans: list[Span]) -> str:
    """The text with every found stretch replaced by its kind in brackets; what overlaps is replaced once."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def personal_data(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with ``spans`` (kind, start, end) and ``masked``, the text without personal data.

    A NULL text is read as empty and has no spans. Columns of ``docs`` named like a new one are replaced.
    """
    new = StructType.fromDDL("spans array<struct<kind:string,start:bigint,end:bigint>>, masked string")
    other = [c for c in docs.columns if c not in ("text", "spans", "masked")]
    docs = docs.select(*other, "text")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            for at, part in slices(batch.column(len(other))):
                texts = part.to_pylist()
                spans = [find(text, automaton) for text in texts]
                made = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], kind),
                        pa.array([mask(text, x) if x else text for text, x in zip(texts, spans)], pa.string())]
                kept = batch.slice(at, len(texts)).columns
                yield pa.RecordBatch.from_arrays(kept + made, [*other, "text", "spans", "masked"])

    return docs.mapInArrow(run, StructType(docs.schema.fields + new.fields))
