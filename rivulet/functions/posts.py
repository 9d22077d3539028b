"""Typing decoded posts to the raw post schema.

Rules per field of the decoded object:

* ``id``: a quoted or bare integer within signed 64 bits; every digit of a 19-digit id is kept because the
  value is never routed through a double.
* ``created_at``: an ISO-8601 instant with ``Z`` or a ``+hh:mm`` offset, held at UTC.
* ``edit_history_tweet_ids``: a list of such integers, ``[]`` when absent or null.
* ``lang``, ``source``, ``text``: strings exactly; another scalar as its JSON text.

Absent or null fields give NULL. A field that cannot be typed sets ``error`` to the first of 'bad_id',
'bad_created_at', 'bad_edit_history' and is itself NULL (the list ``[]``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.json import exact_text, may_hold_numbers, member, member_text

POST_FIELDS = ("created_at", "edit_history_tweet_ids", "id", "lang", "source", "text")
BAD_ID = "bad_id"
BAD_CREATED_AT = "bad_created_at"
BAD_EDIT_HISTORY = "bad_edit_history"

INTEGER_TEXT = r"\A-?[0-9]+\z"
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


# Types a JSON number without fraction or exponent takes in a VARIANT; `1.0` becomes a DECIMAL instead.
INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def integer_or_null(text: Column) -> Column:
    """Text of a signed 64-bit integer as BIGINT; NULL for anything else."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def json_integer_or_null(value: Column) -> Column:
    """A VARIANT holding a JSON integer within signed 64 bits, or a string of one, as BIGINT; NULL for
    anything else (fractions such as `1.0`, exponents, booleans, lists, objects)."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.isin(*INTEGRAL_TYPES), F.try_variant_get(value, "$", "bigint"))
            .when(kind == F.lit("STRING"), integer_or_null(F.try_variant_get(value, "$", "string"))))


def instant_or_null(text: Column) -> Column:
    """An ISO-8601 instant with a zone designator as TIMESTAMP; NULL for anything else."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def typed_post_columns(doc, text) -> dict[str, Column]:
    """Typed raw-post columns plus ``error`` for a decoded post object ``doc``, parsed from the JSON ``text``."""
    id_member = member(doc, "id")
    id_value = json_integer_or_null(id_member)
    id_bad = id_member.isNotNull() & ~F.is_variant_null(id_member) & id_value.isNull()

    created_text = member_text(doc, "created_at")
    created_value = instant_or_null(created_text)
    created_bad = created_text.isNotNull() & created_value.isNull()

    history = member(doc, "edit_history_tweet_ids")
    history_missing = history.isNull() | F.is_variant_null(history)
    history_items = F.try_variant_get(history, "$", "array<variant>")
    history_values = F.transform(history_items, json_integer_or_null)
    history_ok = history_items.isNotNull() & F.forall(history_values, lambda x: x.isNotNull())
    history_bad = ~history_missing & ~F.coalesce(history_ok, F.lit(False))
    empty_ids = F.array().cast("array<bigint>")

    error = (F.when(id_bad, F.lit(BAD_ID))
             .when(created_bad, F.lit(BAD_CREATED_AT))
             .when(history_bad, F.lit(BAD_EDIT_HISTORY)))
    return {
        "created_at": F.when(~created_bad, created_value),
        "edit_history_tweet_ids": F.when(history_missing | history_bad, empty_ids).otherwise(history_values),
        "id": F.when(~id_bad, id_value),
        "lang": exact_text(doc, text, "lang"),
        "source": exact_text(doc, text, "source"),
        "text": exact_text(doc, text, "text"),
        "error": error,
    }


def text_post_columns(doc, text) -> dict[str, Column]:
    """The six post fields as text, as a feed delivers them; the edit history as a list of texts, ``[]``
    when absent or null. ``text`` is the JSON text that ``doc`` was parsed from."""
    history = member(doc, "edit_history_tweet_ids")
    history_missing = history.isNull() | F.is_variant_null(history)
    as_written = F.from_json(text, "edit_history_tweet_ids array<string>")["edit_history_tweet_ids"]
    return {
        "id": exact_text(doc, text, "id"),
        "created_at": exact_text(doc, text, "created_at"),
        "edit_history_tweet_ids": F.when(history_missing, F.array().cast("array<string>"))
                                   .when(may_hold_numbers(doc, "edit_history_tweet_ids"), as_written),
        "lang": exact_text(doc, text, "lang"),
        "source": exact_text(doc, text, "source"),
        "text": exact_text(doc, text, "text"),
    }
