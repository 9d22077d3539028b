"""Price history, traffic alerts and keyword companions, against plain Python over whole tables."""

import collections
import datetime as dt
import re
import statistics

import pytest

from rivulet import schemas
from rivulet.operators import messages as ops
from rivulet.plans import messages, prices
from tests.conftest import tables_dir
from tests.helpers import t

MINUTE = dt.timedelta(minutes=1)


def alerts(counts):
    end, found = max(start for _, start in counts), set()
    for source in {s for s, _ in counts}:
        at = min(start for s, start in counts if s == source)
        series = []
        while at <= end:
            series.append((at, counts.get((source, at), 0)))
            at += MINUTE
        for i in range(30, len(series)):
            before = [n for _, n in series[i - 30:i]]
            score = (series[i][1] - statistics.mean(before)) / max(statistics.stdev(before), 1)
            if abs(score) > 3:
                found.add((series[i][0], series[i][0] + MINUTE, source, series[i][1], round(statistics.mean(before), 9), round(score, 9)))
    return found


def rounded(rows):
    return {(*r[:4], round(r[4], 9), round(r[5], 9)) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traffic_alerts(spark, scale):
    folder = tables_dir(scale)
    counts = {(r["source"], r["window_start"]): r["tweet_count"] for r in messages.count_per_key(spark, folder).collect()}
    assert rounded(messages.traffic_alerts(spark, folder).collect()) == alerts(counts)


def test_silence_and_bursts_are_unusual(spark):
    start = dt.datetime(2024, 3, 4)
    counts = {("steady", start + i * MINUTE): 20 + i % 2 for i in range(40)}
    counts |= {(None, start + i * MINUTE): 1 for i in range(0, 200, 50)} | {(None, start + 120 * MINUTE): 9}
    rows = [(at, at + MINUTE, source, n) for (source, at), n in counts.items()]
    frame = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, source string, tweet_count bigint")
    found = rounded(ops.unusual_counts(frame).collect())
    assert found == alerts(counts) and {(r[2], r[3]) for r in found} == {("steady", 0), (None, 9)}
    assert ops.unusual_counts(frame.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyword_companions(spark, scale):
    folder = tables_dir(scale)
    texts = [set(re.findall(r"\w+", r["text"].lower())) for r in messages.current_posts(spark, folder).collect() if r["text"] is not None]
    posts = collections.Counter(w for words in texts for w in words)
    together = collections.Counter(w for words in texts if "data" in words for w in words)
    want = {w: (n, posts[w], round(n / posts[w] / (posts["data"] / len(texts)), 9)) for w, n in together.items() if n >= 5 and w != "data"}
    found = messages.keyword_companions(spark, folder, "Data").collect()
    assert {r["word"]: (r["with_keyword"], r["post_count"], round(r["lift"], 9)) for r in found} == want and len(found) == len(want)


def test_price_history_taken_in_by_parts(spark, scratch):
    day = dt.date(2024, 1, 2)
    fetched = [(1, 5.0), (2, 5.0), (3, float("nan")), (4, None), (5, 6.0), (5, 6.0), (6, 5.0)]
    bars = [(day, "A", 0.0, 0.0, 0.0, 0.0, price, 0, t(at)) for at, price in fetched]
    want = [(5.0, t(1), t(3)), (None, t(3), t(5)), (6.0, t(5), t(6)), (5.0, t(6), None)]
    for n in (2, 4, 4, 7):  # what has landed before each run
        spark.createDataFrame(bars[:n], schemas.BARS).write.mode("overwrite").parquet(f"{scratch}/daily_bars.parquet")
        found = prices.price_history(spark, scratch, f"{scratch}/history")
    versions = [tuple(r) for r in found.select("adj_close", "valid_from", "valid_to").orderBy("valid_from").collect()]
    assert versions == want
