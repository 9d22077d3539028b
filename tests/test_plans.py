"""Physical plans: partial aggregation before exchanges, no Python in the message jobs, pushed filters and
pruned columns at the scans, and a broadcast for the size-checked watermark join."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions.time import as_of_date
from rivulet.plans import counts, feed, messages, prices
from tests.conftest import tables_dir


def plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_counts_are_partial_before_the_exchange_and_stay_in_the_jvm(spark):
    text = plan(messages.count_per_key(spark, tables_dir("sf0.001")))
    assert "partial_count" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_message_jobs_run_no_python(spark):
    folder = tables_dir("sf0.001")
    for job in (messages.decode_json, messages.conform, messages.export_raw_rejects, feed.filter_keyword,
                feed.select_fields, counts.window_panes):
        text = plan(job(spark, folder))
        assert "EvalPython" not in text, job.__name__


def test_price_filters_reach_the_scan(spark):
    text = plan(prices.pivot_prices(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(bar_date), GreaterThanOrEqual(bar_date,2023-01-01)" in text, text
    assert "In(ticker, [AMZN,GOOGL,MSFT])" in text
    assert "ReadSchema: struct<bar_date:date,ticker:string,adj_close:double,fetched_at:timestamp>" in text
    assert "SortAggregate" not in text


def test_tumble_reads_two_columns(spark):
    text = plan(messages.tumble(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<message_id:bigint,publish_time:timestamp>" in text


def test_watermarks_are_broadcast_to_the_log(spark):
    text = plan(counts.allow_lateness(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_as_of_date(spark):
    row = spark.range(1).select(as_of_date().alias("a"), as_of_date("2024-03-06T23:30:00-02:00").alias("b"),
                                as_of_date(dt.date(2023, 5, 1)).alias("c"), F.current_date().alias("d")).first()
    assert row["b"] == dt.date(2024, 3, 7) and row["c"] == dt.date(2023, 5, 1)
    assert row["a"] == row["d"]
