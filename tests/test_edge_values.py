"""Values at the edge of the rules: closing brackets, line breaks, repeated members, long numbers, styled letters."""

import datetime as dt

from rivulet import schemas
from rivulet.functions.text import holds_word
from rivulet.operators import feed as feed_ops
from rivulet.operators import messages as ops
from rivulet.plans import prices
from rivulet.streaming import jobs


def decoded(spark, payloads):
    log = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "n int, value binary")
    return {r["n"]: r for r in ops.with_key(ops.with_decoded(log)).drop("_doc").collect()}


def test_payloads_that_close_the_array_themselves_are_bad(spark):
    rows = decoded(spark, ['{"source":"a"},0]', '{"source":"a"},0] junk', '{"source":"a"}'])
    assert [rows[i]["reason"] for i in range(3)] == ["bad_json", "bad_json", None]


def test_number_keys_keep_every_digit(spark):
    long = "12345678901234567890123456789012345678901234"
    rows = decoded(spark, ['{"source":%s}' % long, '{"source":100.0}', '{"source":1,"source":7}', '{"source":"x"}'])
    assert [rows[i]["source"] for i in range(4)] == [long, "100.0", "7", "x"]


def test_values_that_end_in_a_line_break_are_bad(spark):
    payloads = [r'{"id":"123\n","source":"a"}', r'{"id":"1","created_at":"2024-01-01T00:00:00Z\n","source":"a"}']
    log = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "n int, value binary")
    assert [r["error"] for r in ops.typed_posts(log).orderBy("n").collect()] == ["bad_id", "bad_created_at"]


def test_the_last_of_repeated_data_members_is_the_post(spark):
    feed = spark.createDataFrame([('{"data":{"id":"first"},"data":{"id":"second"}}',), ('{"data":5,"data":{"id":"x"}}',)], "value string")
    assert [r["data"] for r in feed_ops.unwrapped(feed).collect()] == ['{"id":"second"}', '{"id":"x"}']


def test_letters_outside_the_basic_plane_are_themselves(spark):
    texts = spark.createDataFrame([("d𝐚t𝐚",), ("𠮷",), ("data",), ("𝐚data",), ("🙂data",)], "text string")
    matches = [tuple(r) for r in texts.select(holds_word("text", "data"), holds_word("text", "𠮷"), holds_word("text", "a")).collect()]
    assert [m[0] for m in matches][:4] == [False, False, True, False]
    assert [m[1] for m in matches] == [False, True, False, False, False] and not any(m[2] for m in matches)


def test_failed_loads_leave_the_snapshot(spark, scratch):
    header = "Date,AMZN,GOOGL,MSFT\n"
    for run, content, rows in (("good", header + "2023-01-03,1,2,3\n", 1), ("bad", header + "2023-01-03,x,2,3\n", 1), ("empty", header, 0)):
        objects = spark.createDataFrame([(run, "daily_prices.csv", dt.datetime(2023, 3, 1), content)], schemas.STAGED)
        objects.write.parquet(f"{scratch}/{run}/staged_objects.parquet")
        assert prices.replace_price_snapshot(spark, f"{scratch}/{run}", f"{scratch}/snapshot").count() == rows


def test_backlog_drops_rows_that_are_too_late(spark, scratch):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    batches = [(10, 59, 30), (60, 62), (40,), (70,), (50,), (300,)]
    for n, batch in enumerate(batches):  # all files wait when the job starts
        rows = [(n * 10 + i, start + dt.timedelta(seconds=s), n, bytearray(b'{"source":"web"}')) for i, s in enumerate(batch)]
        spark.createDataFrame(rows, schemas.LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    log = spark.readStream.schema(schemas.LOG).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/log")
    jobs.run_until_caught_up(jobs.start_windowed_counts(log, f"{scratch}/counts", f"{scratch}/checkpoint", trigger={"availableNow": True}))
    first = spark.read.parquet(f"{scratch}/counts").orderBy("window_start").first()
    assert first["tweet_count"] == 4  # the row at 50 s came after the window had closed


def test_tickers_with_a_class_suffix(spark, scratch):
    rows = [(dt.date(2023, 1, 3), "ABC.B", 1.0, 1.0, 1.0, 1.0, 2.5, 10, dt.datetime(2023, 1, 4))]
    spark.createDataFrame(rows,
                          "bar_date date, ticker string, open double, high double, low double, close double, adj_close double, "
                          "volume bigint, fetched_at timestamp").write.parquet(f"{scratch}/daily_bars.parquet")
    found = prices.price_snapshot(spark, scratch, tickers=("ABC.B",)).collect()
    assert [tuple(r) for r in found] == [(dt.date(2023, 1, 3), 2.5)]
