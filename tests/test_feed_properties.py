"""Random feed lines through the feed jobs' steps, against a pure-Python statement of the rules."""

import datetime as dt
import json
import unicodedata

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from rivulet import schemas
from rivulet.functions.json import member_text
from rivulet.operators import feed as ops
from tests.helpers import decode, json_text

values = st.one_of(st.none(), st.booleans(), st.integers(min_value=-10 ** 20, max_value=10 ** 20),
                   st.sampled_from(["big data", "DATA!", "database", "my_data", "#data", "x", "", "dataé"]),
                   st.lists(st.sampled_from(["1", "2", 3, None]), max_size=3))
posts = st.dictionaries(st.sampled_from(["id", "created_at", "edit_history_tweet_ids", "lang", "source", "text",
                                         "author_id"]), values, max_size=7)


@st.composite
def lines(draw):
    kind = draw(st.sampled_from(["post", "post", "post", "null", "errors", "list", "cut", "blank", "twice"]))
    post = draw(posts)
    if kind == "post":
        return json.dumps({"data": post, "matching_rules": [{"id": "1", "tag": ""}]})
    if kind == "null":
        return '{"data": null}'
    if kind == "errors":
        return '{"errors": [{"title": "operational-disconnect"}]}'
    if kind == "list":
        return json.dumps({"data": [post]})
    if kind == "cut":
        return json.dumps({"data": post})[:-1]
    if kind == "blank":
        return " "
    return '{"data": {"text": "first"}, "data": ' + json.dumps(post) + "}"


def _word(c: str) -> bool:
    return unicodedata.category(c)[0] in "LN" or c == "_"


def holds(text, word="data") -> bool:
    if text is None:
        return False
    low = text.lower()
    return any(low[i:i + len(word)] == word and (i == 0 or not _word(low[i - 1]))
               and (i + len(word) == len(low) or not _word(low[i + len(word)])) for i in range(len(low)))


@settings(max_examples=10, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(lines(), min_size=1, max_size=25))
def test_random_feed_lines(spark, texts):
    frame = spark.createDataFrame([(dt.datetime(2024, 3, 4, 0, 0, i), "f.jsonl", x) for i, x in enumerate(texts)],
                                  schemas.FEED)
    found = ops.with_message(ops.with_text_fields(ops.posts(frame)))
    got = [(r["received_at"].second, r["id"], r["text"], r["edit_history_tweet_ids"], json.loads(bytes(r["message"])))
           for r in found.orderBy("received_at").collect()]
    want = []
    for i, line in enumerate(texts):
        reason, doc = decode(line.encode("utf-8"))
        if doc is None or not isinstance(doc.get("data"), dict):
            continue
        post = doc["data"]
        history = post.get("edit_history_tweet_ids")
        history = [] if history is None else ([json_text(x) for x in history] if isinstance(history, list) else None)
        message = {k: post.get(k) for k in ("created_at", "edit_history_tweet_ids", "id", "lang", "source", "text")}
        want.append((i, json_text(post.get("id")), json_text(post.get("text")), history, message))
    assert got == want, texts
    matched = [r["received_at"].second for r in ops.matching(ops.posts(frame), "data").orderBy("received_at")
               .select("received_at", member_text(ops.POST, "text")).collect()]
    assert matched == [i for i, _, text, _, _ in want if holds(text)]


@settings(max_examples=8, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(st.tuples(st.sampled_from(["text", "id", "lang", "zeta", "alpha", "source"]), values),
                         max_size=6), min_size=1, max_size=15))
def test_unwrapped_posts_keep_members_and_order(spark, members):
    texts = ['{"data": {' + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in post) + '}, "x": 1}'
             for post in members]
    frame = spark.createDataFrame([(dt.datetime(2024, 3, 4, 0, 0, i), "f.jsonl", x) for i, x in enumerate(texts)],
                                  schemas.FEED)
    got = [r["data"] for r in ops.unwrapped(frame).orderBy("received_at").collect()]
    assert [list(json.loads(g, object_pairs_hook=list)) for g in got] == [
        [tuple(pair) for pair in json.loads(x, object_pairs_hook=list)[0][1]] for x in texts]
