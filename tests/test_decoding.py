"""Decoding payloads, keys and typing, against hand-written cases and a pure-Python brute force."""

import collections

import pytest
from pyspark.sql import functions as F

from rivulet.operators import messages as ops
from rivulet.plans.messages import export_raw_batch
from tests.helpers import decode, json_text, log_frame, t, typed

BASE = ('{"created_at": "2023-01-01T00:00:10.000Z", "edit_history_tweet_ids": ["1600000000000000001"], '
        '"id": "1600000000000000001", "lang": "en", "source": "web", "text": "Big DATA!"}')

# Payloads made up for the tests, including deliberately broken ones.
PAYLOADS = [
    BASE,
    BASE,
    BASE.replace('"id": "1600000000000000001"', '"id": 1600000000000000001'),
    BASE.replace('"id": "1600000000000000001"', '"id": "x"'),
    BASE.replace('"id": "1600000000000000001"', '"id": "9223372036854775808"'),
    BASE.replace('"id": "1600000000000000001"', '"id": 99999999999999999999'),
    BASE.replace('"id": "1600000000000000001"', '"id": null'),
    BASE.replace('"id": "1600000000000000001"', '"id": 1.0'),
    BASE.replace('["1600000000000000001"]', '[2.0]'),
    BASE.replace('"2023-01-01T00:00:10.000Z"', '"2023-01-01T02:00:10+02:00"'),
    BASE.replace('"2023-01-01T00:00:10.000Z"', '"not a date"'),
    BASE.replace('"2023-01-01T00:00:10.000Z"', '"2023-01-01T00:00:10"'),
    BASE.replace('"edit_history_tweet_ids": ["1600000000000000001"], ', ''),
    BASE.replace('["1600000000000000001"]', '["1", 2]'),
    BASE.replace('["1600000000000000001"]', '["1", "x"]'),
    BASE.replace('["1600000000000000001"]', '"1"'),
    BASE.replace('"source": "web"', '"source": null'),
    BASE.replace('"source": "web", ', ''),
    BASE.replace('"source": "web"', '"source": 42'),
    BASE.replace('"source": "web"', '"source": "web", "source": "Web "'),
    BASE.replace('"lang": "en"', '"lang": "en", "author_id": "7", "possibly_sensitive": false'),
    BASE.replace('"Big DATA!"', '"caf\\u00e9 \\ud83d\\ude00 data"'),
    '{"data": {"id": "1"}}',
    '{"id":',
    '[1]',
    'null',
    '"a bare string"',
    "{'id': '1'}",
    '',
    '   ',
    BASE + ' trailing',
    BASE + BASE,
    b'\x7b\xff\x7d',
    '{"a": NaN}',
]


@pytest.fixture(scope="module")
def log(spark):
    return log_frame(spark, [(i + 1, t(i), i // 3, p) for i, p in enumerate(PAYLOADS)])


def payload_bytes(p):
    return p if isinstance(p, bytes) else p.encode("utf-8")


def test_decode_reasons_match_brute_force(log):
    got = {r["message_id"]: r["reason"] for r in ops.with_decoded(log).select("message_id", "reason").collect()}
    want = {i + 1: decode(payload_bytes(p))[0] for i, p in enumerate(PAYLOADS)}
    assert got == want
    assert got[len(PAYLOADS) - 1] == "bad_utf8"
    assert got[PAYLOADS.index(BASE + " trailing") + 1] == "bad_json"
    assert got[PAYLOADS.index("[1]") + 1] == "not_object"


def test_key_tells_absent_from_null(log):
    keyed = ops.with_key(ops.decoded_only(log), "source").select("message_id", "has_source", "source")
    got = {r["message_id"]: (r["has_source"], r["source"]) for r in keyed.collect()}
    want = {}
    for i, p in enumerate(PAYLOADS):
        reason, doc = decode(payload_bytes(p))
        if reason is None:
            want[i + 1] = ("source" in doc, json_text(doc.get("source")))
    assert got == want
    assert got[PAYLOADS.index(BASE.replace('"source": "web", ', '')) + 1] == (False, None)
    assert got[PAYLOADS.index(BASE.replace('"source": "web"', '"source": null')) + 1] == (True, None)
    assert got[PAYLOADS.index(BASE.replace('"source": "web"', '"source": 42')) + 1] == (True, "42")
    assert got[PAYLOADS.index(BASE.replace('"source": "web"', '"source": "web", "source": "Web "')) + 1] == (True, "Web ")


def test_typing_matches_brute_force(log):
    rows = ops.typed_posts(log).where(F.col("reason").isNull()).collect()
    got = {r["message_id"]: (r["created_at"], list(r["edit_history_tweet_ids"]), r["id"], r["lang"], r["source"],
                             r["text"], r["error"]) for r in rows}
    want = {}
    for i, p in enumerate(PAYLOADS):
        reason, doc = decode(payload_bytes(p))
        if reason is None:
            x = typed(doc)
            want[i + 1] = (x["created_at"], x["edit_history_tweet_ids"], x["id"], x["lang"], x["source"], x["text"],
                           x["error"])
    assert got == want
    assert got[1][2] == 1600000000000000001


def test_export_accounts_for_every_row_once(log):
    accepted, rejected = export_raw_batch(log)
    assert accepted.count() + rejected.count() == log.count()
    reasons = collections.Counter(r["reason"] for r in rejected.collect())
    assert set(reasons) <= {"bad_utf8", "bad_json", "not_object", "bad_id", "bad_created_at", "bad_edit_history"}
    assert reasons["bad_id"] == 4
    assert reasons["bad_edit_history"] == 3
    ids = [r["id"] for r in accepted.collect()]
    assert ids.count(1600000000000000001) >= 3
