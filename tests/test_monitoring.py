"""Monitoring jobs over the landed tables, against pandas brute force."""

import math

import pandas as pd
import pytest

from rivulet.plans.feed import feed_line_repeats
from rivulet.plans.prices import bar_revisions
from tests.conftest import tables_dir


def _ts(value):
    return pd.Timestamp(value).tz_convert("UTC").tz_localize(None).to_pydatetime()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_line_repeats(spark, scale):
    folder = tables_dir(scale)
    lines = pd.read_parquet(f"{folder}/feed_responses.parquet")
    want = {}
    for value, group in lines.groupby("value", dropna=False):
        if len(group) > 1:
            want[value] = (len(group), group["landed_file"].nunique(), _ts(group["received_at"].min()),
                           _ts(group["received_at"].max()))
    got = {r["value"]: (r["receipts"], r["files"], r["first_received"], r["last_received"])
           for r in feed_line_repeats(spark, folder).collect()}
    assert got == want and got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bar_revisions(spark, scale):
    folder = tables_dir(scale)
    bars = pd.read_parquet(f"{folder}/daily_bars.parquet")
    want = {}
    for (day, ticker), group in bars.groupby(["bar_date", "ticker"]):
        if group["fetched_at"].nunique() > 1:
            ordered = group.sort_values("fetched_at")
            want[(day, ticker)] = (len(group), ordered["adj_close"].iloc[0], ordered["adj_close"].iloc[-1])
    got = {(r["bar_date"], r["ticker"]): (r["fetches"], r["first_value"], r["latest_value"])
           for r in bar_revisions(spark, folder).collect()}
    assert set(got) == set(want) and got
    same = lambda a, b: (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or math.isnan(b)) or a == b
    assert all(got[k][0] == want[k][0] and same(got[k][1], want[k][1]) and same(got[k][2], want[k][2]) for k in want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resent_posts(spark, scale):
    from rivulet.plans.messages import resent_posts
    folder = tables_dir(scale)
    log = pd.read_parquet(f"{folder}/topic_messages.parquet")
    log["payload"] = log["value"].map(bytes)
    want = {}
    for payload, group in log.groupby("payload"):
        if group["message_id"].nunique() > 1:
            want[payload] = (group["message_id"].nunique(), len(group), _ts(group["publish_time"].min()),
                             _ts(group["publish_time"].max()))
    got = {bytes(r["value"]): (r["message_ids"], r["rows"], r["first_publish"], r["last_publish"])
           for r in resent_posts(spark, folder).collect()}
    assert got == want and got
