"""Small builders and a pure-Python statement of the decoding and typing rules, used as the brute-force
version the Spark jobs are checked against."""

import datetime as dt
import json
import re

from rivulet import schemas

UTC = dt.timezone.utc


def t(seconds: float) -> dt.datetime:
    """A naive UTC datetime ``seconds`` after 2024-01-01 00:00:00."""
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def log_frame(spark, rows):
    """A message log from ``(message_id, publish_time, arrival_batch, payload)``; text payloads are UTF-8
    encoded, bytes are kept."""
    data = [(m, p, b, bytearray(v.encode("utf-8") if isinstance(v, str) else v)) for m, p, b, v in rows]
    return spark.createDataFrame(data, schemas.LOG)


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def decode(payload: bytes):
    """(reason, object) for a payload, by the rules the jobs implement."""
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except (ValueError, _Bad):
        return "bad_json", None
    if not isinstance(value, dict):
        return "not_object", None
    return None, value


def json_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def as_int(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -2 ** 63 <= value < 2 ** 63 else None
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value):
        number = int(value)
        return number if -2 ** 63 <= number < 2 ** 63 else None
    return None


def as_instant(value):
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})"
    if not isinstance(value, str) or not re.fullmatch(pattern, value):
        return None
    text = value.replace("Z", "+00:00")
    match = re.match(r"(.*?\.)([0-9]+)(.*)", text)
    if match:
        text = match.group(1) + (match.group(2) + "000000")[:6] + match.group(3)
    try:
        return dt.datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)
    except ValueError:
        return None


def typed(post: dict):
    """Raw-post fields and the first typing error of a decoded post."""
    error = None
    raw_id = post.get("id")
    post_id = as_int(raw_id) if raw_id is not None else None
    if raw_id is not None and post_id is None:
        error = error or "bad_id"
    raw_created = post.get("created_at")
    created = as_instant(raw_created) if raw_created is not None else None
    if raw_created is not None and created is None:
        error = error or "bad_created_at"
    history = post.get("edit_history_tweet_ids")
    if history is None:
        ids = []
    elif isinstance(history, list) and all(as_int(x) is not None for x in history):
        ids = [as_int(x) for x in history]
    else:
        ids = []
        error = error or "bad_edit_history"
    return {"created_at": created, "edit_history_tweet_ids": ids, "id": post_id,
            "lang": json_text(post.get("lang")), "source": json_text(post.get("source")),
            "text": json_text(post.get("text")), "error": error}
