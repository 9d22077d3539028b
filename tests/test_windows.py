"""Tumbling windows, late-data replay, and the live streaming job against the replay."""

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions.time import processing_clock, window_start
from rivulet.operators import lateness
from rivulet.operators import messages as ops
from rivulet.operators.ordered import number_rows, prior_max
from rivulet.streaming import jobs
from tests.helpers import log_frame, t

# Delivery batches of a made-up stream: (seconds after 2024-01-01, source) per batch.
BATCHES = [
    [(10, "web"), (59.999, "web"), (30, "ios")],
    [(60, "web"), (62, "web")],
    [(40, "web")],
    [(70, "web")],
    [(50, "web")],
    [(300, "web")],
]


def payload(source):
    return json.dumps({"id": "1", "source": source, "text": "x"})


def fixture_rows():
    rows, n = [], 0
    for b, batch in enumerate(BATCHES):
        for seconds, source in batch:
            n += 1
            rows.append((n, t(seconds), b, payload(source)))
    return rows


def test_windows_align_to_the_epoch(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (t(59.999999),), (t(60),)], "ts timestamp")
    got = [r[0] for r in df.select(window_start("ts", 7)).collect()] + \
          [r[0] for r in df.select(window_start("ts", 60)).collect()]
    assert got[0] == dt.datetime(2023, 12, 31, 23, 59, 57)
    assert got[3:] == [t(0), t(0), t(60)]


def test_batch_windows_equal_spark_window(spark):
    df = spark.range(0, 5000).select((F.lit(1704067200) + F.col("id") * 7919 % 100000 - 50000).cast("timestamp").alias("ts"))
    mine = df.select(window_start("ts", 60).alias("a"), F.window("ts", "60 seconds").start.alias("b"))
    assert mine.where(F.col("a") != F.col("b")).count() == 0


def test_replay_panes_of_the_late_data_fixture(spark):
    counted = ops.counted_messages(log_frame(spark, fixture_rows()))
    groups = lateness.classify_groups(counted, ["source"], 60, 5)
    got = {(r["window_start"], r["source"], r["pane"], r["arrival_batch"]): r["tweet_count"]
           for r in lateness.panes(groups, ["source"]).collect()}
    assert got == {
        (t(0), "ios", "on_time", None): 1, (t(0), "web", "on_time", None): 2, (t(60), "web", "on_time", None): 3,
        (t(300), "web", "on_time", None): 1, (t(0), "web", "late", 2): 1, (t(0), "web", "dropped", None): 1,
    }
    final = {(r["window_start"], r["source"]): r["tweet_count"] for r in lateness.final_counts(groups, ["source"]).collect()}
    assert final == {(t(0), "ios"): 1, (t(0), "web"): 3, (t(60), "web"): 3, (t(300), "web"): 1}


def _replay(rows, seconds=60, late=5):
    """Sequential replay over ascending batches: (batch, window_start, key, status) per row."""
    by_batch = collections.defaultdict(list)
    for b, ts, key in rows:
        by_batch[b].append((ts, key))
    out, wm = [], None
    for b in sorted(by_batch):
        for ts, key in by_batch[b]:
            micros = int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
            start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros - micros % (seconds * 10 ** 6))
            end = start + dt.timedelta(seconds=seconds)
            status = "on_time" if wm is None or wm < end else ("late" if wm < end + dt.timedelta(seconds=late) else "dropped")
            out.append((b, start, key, status))
        latest = max(ts for ts, _ in by_batch[b])
        wm = latest if wm is None or latest > wm else wm
    return out


@pytest.mark.parametrize("seconds", [7, 60, 3600])
def test_replay_matches_sequential_brute_force(spark, seconds):
    rows = []
    for i in range(3000):
        b = i // 17
        at = b * 20 + (i * 37) % 25 - (90 if i % 29 == 0 else 0) - (6 if i % 11 == 0 else 0)
        rows.append((i, t(at), b, payload(["a", "b", None, "a "][i % 4])))
    rows += rows[:40]  # repeated deliveries count twice
    counted = ops.counted_messages(log_frame(spark, rows))
    groups = lateness.classify_groups(counted, ["source"], seconds, 5)
    got = collections.Counter()
    for r in lateness.panes(groups, ["source"]).collect():
        got[(r["window_start"], r["source"], r["pane"], r["arrival_batch"])] += r["tweet_count"]
    want = collections.Counter()
    for b, start, key, status in _replay([(b, ts, json.loads(p)["source"]) for _, ts, b, p in rows], seconds):
        want[(start, key, status, b if status == "late" else None)] += 1
    assert got == want
    if seconds == 60:
        assert sum(v for k, v in got.items() if k[2] == "dropped") > 0
        assert sum(v for k, v in got.items() if k[2] == "late") > 0
    rows_only = spark.createDataFrame([(m, ts, b) for m, ts, b, _ in rows],
                                      "message_id bigint, publish_time timestamp, arrival_batch bigint")
    by_row = collections.Counter((r["window_start"], r["status"], r["arrival_batch"])
                                 for r in lateness.classify_rows(rows_only, seconds, 5).collect())
    assert by_row == collections.Counter((start, status, b) for b, start, _, status in
                                         _replay([(b, ts, m) for m, ts, b, _ in rows], seconds))


def test_row_status_follows_all_rows(spark):
    # (batch, seconds): the watermark before batch 1 and 2 is 61 s, before batch 3 it is 130 s.
    rows = [(i, t(s), b) for i, (b, s) in enumerate([(0, 10), (0, 61), (1, 20), (2, 5), (2, 130), (3, 64)])]
    df = spark.createDataFrame(rows, "message_id bigint, publish_time timestamp, arrival_batch bigint")
    got = {r["message_id"]: r["status"] for r in lateness.classify_rows(df).collect()}
    assert got == {0: "on_time", 1: "on_time", 2: "late", 3: "late", 4: "on_time", 5: "dropped"}
    want = [s for _, _, _, s in _replay([(b, ts, i) for i, ts, b in rows])]
    assert [got[i] for i in sorted(got, key=lambda i: (rows[i][2], i))] == want


def test_prior_max_and_numbering_across_blocks(spark):
    df = spark.createDataFrame([(k, float((k * 7919) % 101)) for k in range(0, 500, 3)], "k bigint, v double")
    got = {r["k"]: r["m"] for r in prior_max(df, "k", "v", "m", block=16).collect()}
    running, want = None, {}
    for k in range(0, 500, 3):
        want[k] = running
        v = float((k * 7919) % 101)
        running = v if running is None else max(running, v)
    assert got == want
    numbered = number_rows(df, ["k"], [F.floor(F.col("k") / 50)]).collect()
    assert sorted((r["row_no"], r["k"]) for r in numbered) == list(enumerate(range(0, 500, 3), start=1))
    with_null = df.union(spark.createDataFrame([(None, 1.0), (None, 2.0)], "k bigint, v double"))
    numbered = number_rows(with_null, ["k", "v"], [F.floor(F.col("k") / 50)]).collect()
    assert sorted((r["row_no"], r["k"]) for r in numbered) == [(1, None), (2, None)] + list(
        enumerate(range(0, 500, 3), start=3))


def test_processing_clock_injected_and_whole_seconds(spark):
    row = spark.range(1).select(processing_clock("2024-03-06T12:00:00.750Z").alias("a"),
                                processing_clock().alias("b")).first()
    assert row["a"] == dt.datetime(2024, 3, 6, 12, 0, 0)
    assert row["b"].microsecond == 0


def _write_batch(spark, folder, batch_no, rows):
    log_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_no:05d}"))


def test_live_stream_agrees_with_replay_and_survives_restart(spark, scratch):
    log_dir, table, checkpoint = f"{scratch}/log", f"{scratch}/counts", f"{scratch}/checkpoint"
    os.makedirs(log_dir)
    rows = fixture_rows()
    by_batch = collections.defaultdict(list)
    for r in rows:
        by_batch[r[2]].append(r)

    def start():
        stream = spark.readStream.schema(schemas.LOG).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(log_dir)
        return jobs.start_windowed_counts(stream, table, checkpoint)[0]

    query = start()
    for b in range(3):
        _write_batch(spark, log_dir, b, by_batch[b])
        query.processAllAvailable()
    query.stop()
    query = start()
    for b in range(3, len(BATCHES)):
        _write_batch(spark, log_dir, b, by_batch[b])
        query.processAllAvailable()
    query.stop()
    got = {(r["window_start"], r["source"]): r["tweet_count"]
           for r in spark.read.schema(schemas.COUNTS).parquet(table).collect()}
    assert got == {(t(0), "ios"): 1, (t(0), "web"): 3, (t(60), "web"): 3}
    assert spark.read.parquet(table).count() == 3


def test_live_stream_fails_on_bad_message_by_default(spark, scratch):
    log_dir = f"{scratch}/log"
    _write_batch(spark, log_dir, 0, [(1, t(1), 0, payload("web")), (2, t(2), 0, "{'x': 1}")])
    stream = spark.readStream.schema(schemas.LOG).option("recursiveFileLookup", "true").parquet(log_dir)
    query = jobs.start_windowed_counts(stream, f"{scratch}/counts", f"{scratch}/ck", trigger={"availableNow": True})[0]
    with pytest.raises(Exception):
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(str(query.exception()))


def test_live_counts_match_the_replay_on_logged_batches(spark, scratch):
    from tests.conftest import tables_dir
    log = spark.read.schema(schemas.LOG).parquet(f"{tables_dir('sf0.01')}/topic_messages.parquet")
    first = sorted(r[0] for r in log.select("arrival_batch").distinct().collect())[:25]
    part = log.where(F.col("arrival_batch").isin(first))
    log_dir, table = f"{scratch}/log", f"{scratch}/counts"
    os.makedirs(log_dir)
    query = None
    for b in first:
        part.where(F.col("arrival_batch") == b).coalesce(1).write.parquet(f"{log_dir}/batch={b:05d}")
        if query is None:
            query = jobs.start_windowed_counts(
                spark.readStream.schema(schemas.LOG).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(log_dir),
                table, f"{scratch}/ck", on_error="quarantine", rejects_path=f"{scratch}/rejects")
        for q in query:
            q.processAllAvailable()
    for q in query:
        q.stop()
    live = {(r["window_start"], r["source"]): r["tweet_count"]
            for r in spark.read.schema(schemas.COUNTS).parquet(table).collect()}
    counted = ops.counted_messages(part)
    closed_before = counted.agg(F.max("publish_time")).first()[0] - dt.timedelta(seconds=5)
    final = lateness.final_counts(lateness.classify_groups(counted, ["source"], 60, 5), ["source"])
    replayed = {(r["window_start"], r["source"]): r["tweet_count"]
                for r in final.where(F.col("window_end") <= F.lit(closed_before)).collect()}
    assert live == replayed and len(live) > 10


def test_windows_before_the_epoch_round_down(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 30, 500000),), (dt.datetime(1969, 12, 31, 23, 59),),
                                (dt.datetime(1960, 6, 15, 12, 0, 7),)], "ts timestamp")
    for seconds in (60, 7):
        got = df.select("ts", window_start("ts", seconds).alias("a"),
                        F.window("ts", f"{seconds} seconds").start.alias("b")).orderBy("ts").collect()
        assert all(r["a"] == r["b"] and r["a"] <= r["ts"] for r in got)
        if seconds == 60:
            assert got[1]["a"] == dt.datetime(1969, 12, 31, 23, 59)
