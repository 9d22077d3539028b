"""Jobs over the landed tables checked against a pure-Python brute force of the same rules."""

import collections
import csv
import datetime as dt
import io
import json
import re
import unicodedata

import pandas as pd
import pytest

from rivulet.plans import counts, feed, messages, prices
from tests.conftest import tables_dir
from tests.helpers import decode, json_text, typed

SCALES = ["sf0.01", "odd"]


def naive(ts) -> dt.datetime:
    return pd.Timestamp(ts).tz_convert("UTC").tz_localize(None).to_pydatetime()


def window(ts: dt.datetime, seconds: int) -> dt.datetime:
    micros = int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros - micros % (seconds * 10 ** 6))


def replay(rows, seconds=60, late=5):
    """(batch, window_start, key, status) per row of (batch, time, key), batches in ascending order."""
    by_batch = collections.defaultdict(list)
    for b, ts, key in rows:
        by_batch[b].append((ts, key))
    out, wm = [], None
    for b in sorted(by_batch):
        for ts, key in by_batch[b]:
            start = window(ts, seconds)
            end = start + dt.timedelta(seconds=seconds)
            status = "on_time" if wm is None or wm < end else (
                "late" if wm < end + dt.timedelta(seconds=late) else "dropped")
            out.append((b, start, key, status))
        latest = max(ts for ts, _ in by_batch[b])
        wm = latest if wm is None or latest > wm else wm
    return out


@pytest.fixture(scope="module", params=SCALES)
def log(request):
    folder = tables_dir(request.param)
    frame = pd.read_parquet(f"{folder}/topic_messages.parquet")
    rows = []
    for m, pt, b, v in frame[["message_id", "publish_time", "arrival_batch", "value"]].itertuples(index=False):
        reason, doc = decode(v)
        rows.append((m, naive(pt), b, reason, doc))
    return folder, rows


def test_decoding_jobs(spark, log):
    folder, rows = log
    got = collections.Counter(tuple(r) for r in messages.decode_json(spark, folder).collect())
    assert got == collections.Counter((m, r, json_text(d.get("source")) if d else None) for m, _, _, r, d in rows)
    got = collections.Counter(tuple(r) for r in messages.key_by(spark, folder).collect())
    assert got == collections.Counter((m, "source" in d, json_text(d.get("source"))) for m, _, _, _, d in rows if d)
    rejected = collections.Counter((r["message_id"], r["reason"]) for r in messages.export_raw_rejects(spark, folder).collect())
    want = collections.Counter()
    for m, _, _, reason, doc in rows:
        reason = reason or typed(doc)["error"]
        if reason:
            want[(m, reason)] += 1
    assert rejected == want


def test_reject_counts_by_reason(spark, log):
    folder, rows = log
    want = collections.defaultdict(list)
    for m, ts, _, reason, doc in rows:
        reason = reason or typed(doc)["error"]
        if reason:
            want[(ts.replace(minute=0, second=0, microsecond=0), reason)].append(m)
    got = {(r["hour_start"], r["reason"]): (r["rejected"], r["messages"])
           for r in messages.reject_counts_by_reason(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}


def test_counts_and_replays(spark, log):
    folder, rows = log
    counted = [(b, ts, json_text(d.get("source"))) for _, ts, b, _, d in rows if d and "source" in d]
    plain = collections.Counter((window(ts, 60), key) for _, ts, key in counted)
    assert {(r["window_start"], r["source"]): r["tweet_count"]
            for r in messages.count_per_key(spark, folder).collect()} == plain
    replayed = replay(counted)
    final = collections.Counter((s, k) for _, s, k, st in replayed if st != "dropped")
    assert {(r["window_start"], r["source"]): r["tweet_count"]
            for r in counts.windowed_counts(spark, folder).collect()} == final
    panes = collections.Counter((s, k, st, b if st == "late" else None) for b, s, k, st in replayed)
    assert {(r["window_start"], r["source"], r["pane"], r["arrival_batch"]): r["tweet_count"]
            for r in counts.window_panes(spark, folder).collect()} == panes
    hourly = collections.Counter((s, k) for _, s, k, st in replay(counted, 3600) if st != "dropped")
    assert {(r["window_start"], r["source"]): r["tweet_count"]
            for r in counts.hourly_source_counts(spark, folder).collect()} == hourly
    broker = {(r["window_start"], r["source"]): r["tweet_count"]
              for r in counts.windowed_counts_broker_watermark(spark, folder).collect()}
    assert broker == plain


def test_keys_and_reports(spark, log):
    folder, rows = log
    counted = [(m, ts, b, json_text(doc["source"])) for m, ts, b, reason, doc in rows if reason is None and "source" in doc]
    groups, totals = collections.defaultdict(list), collections.defaultdict(list)
    for m, ts, b, key in counted:
        groups[window(ts, 60), key].append(m)
        totals[key].append(ts)
    got = {(r["window_start"], r["source"]): sorted(r["message_ids"]) for r in messages.group_by_key(spark, folder).collect()}
    assert got == {k: sorted(v) for k, v in groups.items()}
    assert {tuple(r) for r in messages.source_totals(spark, folder).collect()} == {(k, len(v), min(v), max(v)) for k, v in totals.items()}

    report = collections.defaultdict(collections.Counter)
    counts_of = collections.Counter()
    for _, start, key, status in replay([(b, ts, key) for _, ts, b, key in counted]):
        report[start][status] += 1
        counts_of[start, key] += status != "dropped"
    got = {r["window_start"]: (r["on_time"], r["late"], r["dropped"]) for r in counts.lateness_report(spark, folder).collect()}
    assert got == {k: (v["on_time"], v["late"], v["dropped"]) for k, v in report.items()}
    legacy = counts.windowed_counts_legacy(spark, folder)
    assert legacy.columns == ["processing_time", "source", "tweet_count"]
    assert collections.Counter((r["source"], r["tweet_count"]) for r in legacy.collect()) == collections.Counter(
        (key, n) for (_, key), n in counts_of.items() if n)

    by_lang = collections.Counter()
    speaking = [(b, ts, json_text(doc["lang"])) for _, ts, b, reason, doc in rows if reason is None and "lang" in doc]
    for _, start, lang, status in replay(speaking):
        by_lang[start, lang] += status != "dropped"
    got = {(r["window_start"], r["lang"]): r["message_count"] for r in counts.windowed_counts_by_lang(spark, folder).collect()}
    assert got == {k: n for k, n in by_lang.items() if n}


def test_raw_tables(spark, log):
    folder, rows = log
    fields = ("created_at", "edit_history_tweet_ids", "id", "lang", "source", "text")
    posts = [typed(doc) for *_, reason, doc in rows if reason is None]
    want = collections.Counter(str([p[f] for f in fields]) for p in posts if p["error"] is None)
    read = lambda df: collections.Counter(str([r[f] for f in fields]) for r in df.collect())
    assert read(messages.export_raw(spark, folder)) == want
    assert read(messages.append_table(spark, folder)) == want + want


@pytest.mark.parametrize("scale", SCALES)
def test_streams_land_what_they_read(spark, scale):
    folder = tables_dir(scale)
    for job, table in ((messages.read_messages, "topic_messages"), (feed.read_feed, "feed_responses")):
        landed = spark.read.parquet(f"{folder}/{table}.parquet")
        assert collections.Counter(map(str, job(spark, folder).collect())) == collections.Counter(map(str, landed.collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_published_messages(spark, scale):
    folder = tables_dir(scale)
    posts = []
    for row in spark.read.parquet(f"{folder}/feed_responses.parquet").collect():
        reason, line = decode(row["value"].encode())
        if reason is None and isinstance(line.get("data"), dict):
            posts.append({f: line["data"].get(f) for f in feed.TEXT_FIELDS})
    digest = lambda post: json.dumps(post, sort_keys=True)
    for job, wanted in ((feed.publish_messages, posts), (feed.ingest_feed, [p for p in posts if holds(p["text"], "data")])):
        got = job(spark, folder).collect()
        assert collections.Counter(digest(json.loads(bytes(r["value"]))) for r in got) == collections.Counter(map(digest, wanted))
        assert collections.Counter((r["text"], r["id"]) for r in got) == collections.Counter((p["text"], json_text(p["id"])) for p in wanted)


def _word_char(c: str) -> bool:
    return unicodedata.category(c)[0] in "LN" or c == "_"


def holds(text, word) -> bool:
    if text is None:
        return False
    low, i = text.lower(), text.lower().find(word)
    while i >= 0:
        before = low[i - 1] if i > 0 else None
        after = low[i + len(word)] if i + len(word) < len(low) else None
        if (before is None or not _word_char(before)) and (after is None or not _word_char(after)):
            return True
        i = low.find(word, i + 1)
    return False


@pytest.mark.parametrize("scale", SCALES)
def test_feed_jobs(spark, scale):
    folder = tables_dir(scale)
    frame = pd.read_parquet(f"{folder}/feed_responses.parquet")
    posts = []
    for ra, line in frame[["received_at", "value"]].itertuples(index=False):
        reason, doc = decode(line.encode("utf-8"))
        if doc is not None and isinstance(doc.get("data"), dict):
            posts.append((naive(ra), doc["data"]))
    got = collections.Counter(tuple(r) for r in feed.filter_keyword(spark, folder).collect())
    assert got == collections.Counter((ra, json_text(p.get("id")), json_text(p.get("text")))
                                      for ra, p in posts if holds(json_text(p.get("text")), "data"))
    raw = collections.Counter((r["id"], r["text"], r["created_at"]) for r in feed.feed_to_raw_table(spark, folder).collect())
    want = collections.Counter()
    for _, p in posts:
        x = typed(p)
        if holds(json_text(p.get("text")), "data") and x["error"] is None:
            want[(x["id"], x["text"], x["created_at"])] += 1
    assert raw == want
    encoded = collections.Counter((r["received_at"], json.dumps(json.loads(bytes(r["value"]).decode("utf-8")), sort_keys=True))
                                  for r in feed.encode_json(spark, folder).collect())
    fields = ["created_at", "edit_history_tweet_ids", "id", "lang", "source", "text"]
    assert encoded == collections.Counter((ra, json.dumps({k: p.get(k) for k in fields}, sort_keys=True)) for ra, p in posts)


def load_object(content: str):
    """('ok', rows) or ('bad', line, reason) for one staged CSV object."""
    records, reader, start = [], csv.reader(io.StringIO(content, newline=""), strict=True), 1
    try:
        for record in reader:
            records.append((start, record))
            start = reader.line_num + 1
    except csv.Error:
        records.append((start, None))
    while records and records[-1][1] == []:
        records.pop()
    if not records or content.split("\n", 1)[0].removesuffix("\r") != "Date,AMZN,GOOGL,MSFT":
        return ("bad", records[0][0] if records else 1, "bad_header")
    out = []
    for n, (line, record) in enumerate(records[1:], start=1):
        if record is None or len(record) != 4:
            return ("bad", line, "bad_field_count")
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", record[0]):
                raise ValueError(record[0])
            day = dt.date.fromisoformat(record[0])
        except ValueError:
            return ("bad", line, "bad_value")
        if not all(x == "" or re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", x) for x in record[1:]):
            return ("bad", line, "bad_value")
        out.append((n, day) + tuple(None if x == "" else float(x) for x in record[1:]))
    return ("ok", out)


@pytest.mark.parametrize("scale", SCALES)
def test_staged_objects(spark, scale):
    folder = tables_dir(scale)
    staged = pd.read_parquet(f"{folder}/staged_objects.parquet")
    results = {b: load_object(c) for b, c in zip(staged.bucket, staged.content)}
    got = {(r["bucket"], r["row_no"]): tuple(r)[2:] for r in prices.read_staged_csv(spark, folder).collect()}
    assert got == {(b, row[0]): row[1:] for b, v in results.items() if v[0] == "ok" for row in v[1]}
    rejects = {r["bucket"]: (r["line_no"], r["reason"]) for r in prices.staged_csv_rejects(spark, folder).collect()}
    assert rejects == {b: v[1:] for b, v in results.items() if v[0] == "bad"}
    good = sorted((c, b) for b, c in zip(staged.bucket, staged.created_at) if results[b][0] == "ok")
    final = sorted(tuple(r) for r in prices.replace_price_snapshot(spark, folder).collect())
    assert final == sorted(row[1:] for row in (results[good[-1][1]][1] if good else []))
