"""Streaming jobs: declared-schema sources, exactly-once sinks across restarts, quarantine and failure."""

import datetime as dt
import json
import os

import pytest

from rivulet import schemas
from rivulet.plans.feed import read_published
from rivulet.streaming import jobs
from rivulet.streaming.sources import feed_table_stream, feed_text_stream, message_stream, published_stream
from tests.helpers import log_frame, t

GOOD = {"created_at": "2024-01-01T00:00:01Z", "edit_history_tweet_ids": ["1700000000000000001"],
        "id": "1700000000000000001", "lang": "en", "source": "web", "text": "big data day"}


def post(**changes):
    return json.dumps({**GOOD, **changes})


def write_log(spark, folder, name, rows):
    log_frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_export_raw_restarts_without_losing_or_repeating(spark, scratch):
    log_dir = f"{scratch}/log"
    write_log(spark, log_dir, "part1", [(1, t(1), 0, post()), (2, t(2), 0, post(id="x")), (3, t(3), 0, "[1]")])

    def run():
        stream = message_stream(spark, log_dir)
        queries = jobs.start_export_raw(stream, f"{scratch}/raw", f"{scratch}/ck", on_error="quarantine",
                                        rejects_path=f"{scratch}/rejects", trigger={"availableNow": True})
        jobs.run_until_caught_up(queries)

    run()
    run()
    write_log(spark, log_dir, "part2", [(4, t(4), 1, post(id="1700000000000000002")), (4, t(4), 1, post(id="1700000000000000002"))])
    run()
    raw = sorted(r["id"] for r in spark.read.schema(schemas.RAW_POST).parquet(f"{scratch}/raw").collect())
    assert raw == [1700000000000000001, 1700000000000000002, 1700000000000000002]
    rejects = sorted((r["message_id"], r["reason"]) for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert rejects == [(2, "bad_id"), (3, "not_object")]


def test_export_raw_fails_by_default(spark, scratch):
    write_log(spark, f"{scratch}/log", "part1", [(1, t(1), 0, post()), (2, t(2), 0, "{'id': '1'}")])
    queries = jobs.start_export_raw(message_stream(spark, f"{scratch}/log"), f"{scratch}/raw", f"{scratch}/ck",
                                    trigger={"availableNow": True})
    with pytest.raises(Exception):
        jobs.run_until_caught_up(queries)


def test_quarantine_needs_a_place(spark, scratch):
    with pytest.raises(ValueError):
        jobs.start_export_raw(None, "x", "y", on_error="quarantine")


def feed_line(data):
    return json.dumps({"data": data, "matching_rules": [{"id": "1", "tag": ""}]})


# Feed lines made up for the tests: posts with and without the keyword, and lines without a post.
LINES = [feed_line(json.loads(post())), feed_line(json.loads(post(text="database only"))),
         feed_line(json.loads(post(text="DATA!", id="1700000000000000009", source=None))),
         '{"errors": [{"title": "x"}]}', "", '{"data": null}', '{"data": {"id": "1", "te',
         feed_line(json.loads(post(created_at="not a date", text="#data")))]


def test_feed_publishes_one_log_read_by_export_and_counts(spark, scratch):
    feed_dir, log_dir = f"{scratch}/feed", f"{scratch}/log"
    lines = spark.createDataFrame([(t(i), "collector-0.jsonl", v) for i, v in enumerate(LINES)], schemas.FEED)
    lines.coalesce(1).write.parquet(feed_dir)
    publish = jobs.start_publish(feed_table_stream(spark, feed_dir), log_dir, f"{scratch}/ck-publish", rule="data",
                                 trigger={"availableNow": True})
    jobs.run_until_caught_up([publish])
    published = read_published(spark, log_dir).collect()
    assert sorted(r["text"] for r in published) == ["#data", "DATA!", "big data day"]
    assert all(set(json.loads(bytes(r["value"]).decode())) == set(GOOD) for r in published)
    assert [r["source"] for r in published if r["text"] == "DATA!"] == [None]

    exports = jobs.start_export_raw(published_stream(spark, log_dir), f"{scratch}/raw", f"{scratch}/ck-raw",
                                    on_error="quarantine", rejects_path=f"{scratch}/rejects",
                                    trigger={"availableNow": True})
    counts = jobs.start_windowed_counts(published_stream(spark, log_dir), f"{scratch}/counts", f"{scratch}/ck-counts",
                                        trigger={"availableNow": True})
    jobs.run_until_caught_up(exports + counts)
    raw = spark.read.schema(schemas.RAW_POST).parquet(f"{scratch}/raw").collect()
    assert sorted(r["text"] for r in raw) == ["DATA!", "big data day"]
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/rejects").collect()] == ["bad_created_at"]


def test_text_feed_stream_picks_up_new_files(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/collector-00.jsonl", "w") as out:
        out.write("\n".join(LINES[:4]) + "\n")
    query = jobs.start_copy(feed_text_stream(spark, landing), f"{scratch}/lines", f"{scratch}/ck")
    query.processAllAvailable()
    with open(f"{landing}/collector-01.jsonl", "w") as out:
        out.write("\n".join(LINES[4:]) + "\n")
    query.processAllAvailable()
    query.stop()
    values = sorted(r["value"] for r in spark.read.parquet(f"{scratch}/lines").collect())
    assert values == sorted(LINES)


def test_live_counts_quarantine_and_legacy_layout(spark, scratch):
    log_dir = f"{scratch}/log"
    rows = [(1, t(1), 0, post()), (2, t(2), 0, "{'source': 'web'}"), (3, t(3), 0, json.dumps({"id": "1"})),
            (4, t(4), 0, post(source="ios")), (5, t(200), 1, post())]
    write_log(spark, log_dir, "part1", rows)
    queries = jobs.start_windowed_counts(message_stream(spark, log_dir), f"{scratch}/counts", f"{scratch}/ck",
                                         on_error="quarantine", rejects_path=f"{scratch}/rejects",
                                         with_bounds=False, trigger={"availableNow": True})
    jobs.run_until_caught_up(queries)
    counts = spark.read.schema(schemas.LEGACY_COUNTS).parquet(f"{scratch}/counts")
    assert counts.columns == ["processing_time", "source", "tweet_count"]
    assert sorted((r["source"], r["tweet_count"]) for r in counts.collect()) == [("ios", 1), ("web", 1)]
    rejects = sorted((r["message_id"], r["reason"]) for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert rejects == [(2, "bad_json"), (3, "no_source")]


def test_command_line_runs_a_job_once(spark, scratch):
    from rivulet.__main__ import main
    write_log(spark, f"{scratch}/log", "part1", [(1, t(1), 0, post()), (2, t(100), 1, post())])
    main(["windowed-counts", "--log", f"{scratch}/log", "--table", f"{scratch}/counts", "--checkpoint",
          f"{scratch}/ck", "--window-seconds", "30", "--once"])
    got = [(r["window_start"], r["tweet_count"]) for r in spark.read.parquet(f"{scratch}/counts").collect()]
    assert got == [(t(0), 1)]


def test_command_line_snapshot_and_export(spark, scratch):
    from rivulet.__main__ import main
    from rivulet.sources.snapshot import SnapshotTable
    from tests.conftest import tables_dir
    folder = tables_dir("sf0.001")
    main(["price-snapshot", "--tables", folder, "--snapshot", f"{scratch}/snapshot", "--end", "2024-01-01"])
    table = SnapshotTable(spark, f"{scratch}/snapshot", schemas.price_table(["MSFT", "AMZN", "GOOGL"]))
    rows = table.read().collect()
    assert rows and all(row["Date"] < dt.date(2024, 1, 1) for row in rows)
    write_log(spark, f"{scratch}/log", "part1", [(1, t(1), 0, post()), (2, t(2), 0, "[1]")])
    main(["export-raw", "--log", f"{scratch}/log", "--table", f"{scratch}/raw", "--checkpoint", f"{scratch}/ck",
          "--on-error", "quarantine", "--rejects", f"{scratch}/rejects", "--once"])
    assert [r["id"] for r in spark.read.schema(schemas.RAW_POST).parquet(f"{scratch}/raw").collect()] == [
        1700000000000000001]


def test_command_line_ingests_landed_text_files(spark, scratch):
    from rivulet.__main__ import main
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/collector-00.jsonl", "w") as out:
        out.write("\n".join(LINES) + "\n")
    main(["ingest-feed", "--feed", landing, "--text", "--log", f"{scratch}/log", "--checkpoint", f"{scratch}/ck",
          "--keyword", "data", "--once"])
    published = read_published(spark, f"{scratch}/log").collect()
    assert sorted(r["text"] for r in published) == ["#data", "DATA!", "big data day"]
