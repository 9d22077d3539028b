"""Current posts, trending hashtags and staging areas, against plain Python over whole tables."""

import collections
import datetime as dt
import json
import os
import re

import pytest

from rivulet import schemas
from rivulet.operators import messages as ops
from rivulet.operators.prices import missing_bars, price_indicators
from rivulet.plans import messages, prices
from rivulet.sources.snapshot import SnapshotTable
from tests.conftest import tables_dir
from tests.helpers import decode, log_frame, t, typed


def log_rows(spark, folder):
    return spark.read.parquet(f"{folder}/topic_messages.parquet").collect()


def row_of(post_id, fields):
    return (post_id, *(tuple(fields[f]) if isinstance(fields[f], list) else fields[f] for f in schemas.RAW_POST.fieldNames()))


def current(rows):
    """The latest version of each post, by the order of ids, publish times and message ids."""
    best = {}
    for row in rows:
        reason, post = decode(row["value"])
        fields = typed(post) if reason is None else {"error": reason}
        if fields["error"] is None and fields["id"] is not None:
            post_id, order = (fields["edit_history_tweet_ids"] or [fields["id"]])[0], (fields["id"], row["publish_time"], row["message_id"])
            if post_id not in best or order > best[post_id][0]:
                best[post_id] = (order, row_of(post_id, fields))
    return sorted(v for _, v in best.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_posts(spark, scale):
    folder = tables_dir(scale)
    want = current(log_rows(spark, folder))
    got = [row_of(r["post_id"], r.asDict()) for r in messages.current_posts(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[0]) == want and len(want) > 100


def test_current_posts_don_t_depend_on_copies_or_order(spark):
    version = lambda i, text, history: json.dumps({"id": str(i), "text": text, "edit_history_tweet_ids": history})
    rows = [(1, t(1), 0, version(10, "first", ["10"])), (2, t(2), 0, version(12, "edited", ["10", "12"])), (3, t(9), 1, version(10, "first", ["10"])),
            (4, t(3), 0, version(20, "alone", [])), (5, t(4), 0, version(20, "re-sent", [])), (6, t(4), 0, '{"text": "no id"}')]
    for log in (rows, rows[::-1] + rows):
        found = ops.current_posts(ops.typed_posts(log_frame(spark, log))).collect()
        assert sorted((r["post_id"], r["text"]) for r in found) == [(10, "edited"), (20, "re-sent")]


def hashtags(text):
    return {h.lower() for h in re.findall(r"(?<!\w)#(\w+)", text)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trending_hashtags(spark, scale):
    folder, holders = tables_dir(scale), collections.defaultdict(set)
    for row in log_rows(spark, folder):
        reason, post = decode(row["value"])
        if reason is None and isinstance(post.get("text"), str):
            for tag in hashtags(post["text"]):
                holders[row["publish_time"].replace(minute=0, second=0, microsecond=0), tag].add(row["message_id"])
    count, want = {k: len(v) for k, v in holders.items()}, []
    for hour in {h for h, _ in count}:
        best = sorted((-n, tag) for (h, tag), n in count.items() if h == hour)[:20]
        want += [(hour, i + 1, tag, -n, -n - count.get((hour - dt.timedelta(hours=1), tag), 0)) for i, (n, tag) in enumerate(best)]
    assert sorted(tuple(r) for r in messages.trending_hashtags(spark, folder).collect()) == sorted(want) and want


def test_hashtags_begin_after_other_characters(spark):
    texts = ["#One #one ##two a#no _#no #three#no (#four_4)", "𝒜#no #𝒜b", "# #", ""]
    rows = [(i, t(0), 0, json.dumps({"text": text})) for i, text in enumerate(texts + texts[:1])] + [(9, t(0), 0, '{"text": 5}')]
    found = {r["hashtag"]: r["post_count"] for r in ops.hashtag_counts(log_frame(spark, rows)).collect()}
    assert found == {"one": 2, "two": 2, "three": 2, "four_4": 2, "𝒜b": 1}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_staging_areas_of_loaded_runs_are_removed(spark, scratch, scale):
    folder, staging = tables_dir(scale), scratch + "/staging"
    os.makedirs(scratch + "/staging-of-another-run/bucket=x")
    runs = prices.clear_staging(spark, folder, scratch + "/snapshot", staging).collect()
    loaded = collections.Counter(r["bucket"] for r in prices.read_staged_csv(spark, folder).collect())
    failed = {r["bucket"] for r in prices.staged_csv_rejects(spark, folder).collect()}
    objects = spark.read.parquet(f"{folder}/staged_objects.parquet").collect()
    assert {tuple(r) for r in runs} == {(o["bucket"], o["created_at"], o["bucket"] not in failed,
                                         None if o["bucket"] in failed else loaded[o["bucket"]], o["bucket"] in failed) for o in objects}
    assert len(runs) == len(objects) > len(failed) > 0
    assert {name for name in os.listdir(staging) if name.startswith("bucket=")} == {f"bucket={b}" for b in failed}
    assert os.listdir(scratch + "/staging-of-another-run") == ["bucket=x"]
    table = SnapshotTable(spark, scratch + "/snapshot", schemas.price_table(["MSFT", "AMZN", "GOOGL"])).read()
    assert sorted(map(str, table.collect())) == sorted(map(str, prices.replace_price_snapshot(spark, folder).collect()))
    with pytest.raises(Exception):
        prices.clear_staging(spark, folder, scratch + "/snapshot", staging)  # areas of an earlier run aren't touched


def test_a_later_fetch_settles_a_missing_bar(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(day(n), ticker, 0.0, 0.0, 0.0, 0.0, 1.0 + n, 0, t(n)) for n in (1, 2, 4, 5) for ticker in ("A", "a") if (n, ticker) != (2, "a")]
    rows.append((day(4), "A", 0.0, 0.0, 0.0, 0.0, float("nan"), 0, t(99)))
    owed = lambda: {tuple(r)[:3] for r in missing_bars(spark.createDataFrame(rows, schemas.BARS)).collect()}
    assert owed() == {("a", day(2), "absent"), ("A", day(4), "no_price")}
    rows += [(day(4), "A", 0.0, 0.0, 0.0, 0.0, 3.0, 0, t(100))]
    assert owed() == {("a", day(2), "absent")}


def test_returns_don_t_depend_on_the_price_level(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(n), ticker, 0.0, 0.0, 0.0, 0.0, level * (10 + n % 7), 0, t(0))
            for n in range(30) for ticker, level in (("A", 1.0), ("B", 64.0))]
    found = collections.defaultdict(list)
    for r in price_indicators(spark.createDataFrame(rows, schemas.BARS)).orderBy("bar_date").collect():
        found[r["ticker"]].append((r["daily_return"], r["volatility_20"]))
    assert found["A"] == found["B"] and [v is None for _, v in found["A"]] == [True] * 20 + [False] * 10
