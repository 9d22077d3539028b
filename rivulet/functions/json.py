"""Strict JSON decoding of payloads, with a reason for every payload that does not decode.

A payload decodes when it is valid UTF-8 holding exactly one JSON object. Spark's JSON parser stops after the
first complete value and ignores what follows, so the text is parsed as the first element of the array
``[<text>\\n,"<end mark>"]``: trailing text either breaks that array or changes its length, and only a payload that is
exactly one value yields a two-element array ending in the mark, which is random so that no payload can hold it. The parser is strict otherwise (no
single quotes, NaN, leading zeros or trailing commas), and with the session settings of
``rivulet.session`` a repeated key keeps its last value.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARK = uuid.uuid4().hex

BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wrapped(text) -> Column:
    """``text`` parsed as the first element of ``[<text>\n,"<end mark>"]`` (a VARIANT), or NULL when that is not JSON.

    This is the expensive step; ``single_value`` then reads the result cheaply.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f'\n,"{END_MARK}"]')))


def single_value(wrapped) -> Column:
    """The payload's value from ``parse_wrapped``, or NULL unless the text was exactly one JSON value."""
    wrapped = _col(wrapped)
    single = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARK)) & F.try_variant_get(
        wrapped, "$[2]", "variant").isNull()
    return F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_single_value(text) -> Column:
    """The JSON value in ``text`` as a VARIANT, or NULL unless ``text`` holds exactly one strict JSON value."""
    return single_value(parse_wrapped(text))


def is_object(doc) -> Column:
    """Whether a VARIANT holds a JSON object (NULL input gives false): only an object casts to an empty
    struct, and the cast converts no members."""
    return F.coalesce(F.try_variant_get(_col(doc), "$", "struct<>").isNotNull(), F.lit(False))


def starts_an_object(text) -> Column:
    """For text already known to hold exactly one JSON value: whether that value is an object, read from its
    first character after JSON white space (an object is the only value that starts with a brace)."""
    return F.coalesce(F.ltrim(_col(text), F.lit(" \t\n\r")).startswith("{"), F.lit(False))


def payload_text(value) -> Column:
    """Payload bytes as text; invalid UTF-8 is flagged by ``F.is_valid_utf8`` before the text is trusted."""
    return _col(value).cast("string")


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def member(doc, name: str) -> Column:
    """Member ``name`` of a JSON object as a VARIANT: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(_col(doc), _path(name), "variant")


def has_member(doc, name: str) -> Column:
    """Whether the object has member ``name``, even when its value is JSON null."""
    return member(doc, name).isNotNull()


def member_text(doc, name: str) -> Column:
    """Member ``name`` as text: a string exactly as given, another value as its JSON text, NULL for null or
    absent."""
    return F.try_variant_get(_col(doc), _path(name), "string")


def may_hold_numbers(doc, name: str) -> Column:
    """Whether member ``name`` is a number, a list or an object. A VARIANT keeps at most 38 digits of a number and no
    zero at the end of a fraction, so these are better read from the JSON text again."""
    return F.coalesce(F.schema_of_variant(member(doc, name)).rlike("INT|DECIMAL|DOUBLE|FLOAT|ARRAY|OBJECT"), F.lit(False))


def exact_text(doc, text, name: str) -> Column:
    """Member ``name`` as text like ``member_text``, with all digits of whole numbers. ``text`` is the JSON text that
    ``doc`` was parsed from. Fractions are written as the shortest number that reads the same: `100.0` stays, `1.50`
    becomes `1.5`."""
    as_written = F.from_json(_col(text), f"`{name}` string")[name]
    return F.when(may_hold_numbers(doc, name), as_written).otherwise(member_text(doc, name))


def encode_object(doc, text, names) -> Column:
    """UTF-8 JSON bytes of an object holding exactly ``names``, each with the value it has in ``doc``, parsed from the
    JSON ``text`` (types and digits kept, JSON null when the member is null or absent)."""
    def value(name: str) -> Column:
        encoded = F.when(may_hold_numbers(doc, name), exact_text(doc, text, name)).otherwise(F.to_json(member(doc, name)))
        return F.coalesce(encoded, F.lit("null"))

    members = [part for i, n in enumerate(names) for part in (F.lit(("," if i else "{") + _name(n)), value(n))]
    return F.encode(F.concat(*members, F.lit("}")), "UTF-8")


def _name(name: str) -> str:
    return json.dumps(name) + ":"


def encode_columns(names) -> Column:
    """UTF-8 JSON bytes of an object holding exactly the columns ``names`` with their values, nulls kept."""
    return F.encode(F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"}), "UTF-8")
