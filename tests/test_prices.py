"""Price pivot, CSV staging, snapshot replacement and staged CSV loading."""

import datetime as dt
import math
import os

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.operators import prices as ops
from rivulet.plans.prices import price_rows, snapshot_prices
from rivulet.sources import sinks, staged_csv
from rivulet.sources.snapshot import SnapshotTable

D = dt.date
FETCHED = dt.datetime(2023, 1, 10)
BARS = [
    (D(2022, 12, 30), "MSFT", 9.0), (D(2023, 1, 3), "MSFT", 3.0), (D(2023, 1, 3), "AMZN", 1.0),
    (D(2023, 1, 3), "GOOGL", 2.0), (D(2023, 1, 4), "MSFT", 3.5), (D(2023, 1, 4), "AMZN", float("nan")),
    (D(2023, 1, 4), "AAA", 7.0), (D(2023, 1, 5), "MSFT", 4.0),
]
PRICES = schemas.price_table(ops.DEFAULT_TICKERS)


def bars_frame(spark, rows):
    full = [(d, tk, None, None, None, None, p, 0, f) for d, tk, p, f in rows]
    return spark.createDataFrame(full, schemas.BARS)


@pytest.fixture()
def bars(spark):
    return bars_frame(spark, [(d, tk, p, FETCHED) for d, tk, p in BARS])


def test_pivot_of_the_price_fixture(bars):
    got = sorted(tuple(r) for r in price_rows(bars, start=D(2023, 1, 1), end=D(2023, 1, 5)).collect())
    assert got == [(D(2023, 1, 3), 1.0, 2.0, 3.0), (D(2023, 1, 4), None, None, 3.5)]
    assert price_rows(bars, end=D(2023, 1, 5)).columns == ["Date", "AMZN", "GOOGL", "MSFT"]


def test_latest_fetch_wins_even_when_it_is_nan(spark):
    rows = [(D(2023, 2, 1), "MSFT", 1.0, dt.datetime(2023, 2, 1, 20)), (D(2023, 2, 1), "MSFT", 2.0, dt.datetime(2023, 2, 2)),
            (D(2023, 2, 1), "MSFT", 2.0, dt.datetime(2023, 2, 2)), (D(2023, 2, 1), "AMZN", 5.0, dt.datetime(2023, 2, 1)),
            (D(2023, 2, 1), "AMZN", float("nan"), dt.datetime(2023, 2, 3)), (D(2023, 2, 1), "msft", 9.0, dt.datetime(2023, 2, 4))]
    got = price_rows(bars_frame(spark, rows), end=D(2024, 1, 1)).collect()
    assert [tuple(r) for r in got] == [(D(2023, 2, 1), None, None, 2.0)]


def test_order_numbers_dates(spark):
    rows = [(D(2023, 1, 1) + dt.timedelta(days=i * 3), "MSFT", float(i), FETCHED) for i in range(200)]
    numbered = ops.order_by_date(price_rows(bars_frame(spark, rows), end=D(2025, 1, 1))).collect()
    assert sorted((r["row_no"], r["Date"]) for r in numbered) == [
        (i + 1, D(2023, 1, 1) + dt.timedelta(days=i * 3)) for i in range(200)]


def test_csv_round_trip_keeps_order_values_and_gaps(spark, scratch, bars):
    rows = [(D(2023, 1, 1) + dt.timedelta(days=i), tk, p, FETCHED)
            for i in range(300) for tk, p in (("MSFT", 1e-7 * i), ("AMZN", 123456789.123 + i), ("GOOGL", float("nan") if i % 5 == 0 else 1.0 / (i + 1)))]
    wide = price_rows(bars_frame(spark, rows), end=D(2025, 1, 1)).repartition(7)
    sinks.write_csv(wide, f"{scratch}/stage")
    files = sorted(f for f in os.listdir(f"{scratch}/stage") if f.endswith(".csv"))
    assert all(open(f"{scratch}/stage/{f}").readline().strip() == "Date,AMZN,GOOGL,MSFT" for f in files)
    back = sinks.read_csv_in_file_order(spark, f"{scratch}/stage", PRICES).orderBy("row_no").collect()
    want = sorted(tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r) for r in wide.collect())
    assert [tuple(r)[1:] for r in back] == want
    assert [r["row_no"] for r in back] == list(range(1, 301))


def test_snapshot_replace_is_atomic(spark, scratch, bars):
    table = SnapshotTable(spark, f"{scratch}/snapshot", PRICES)
    assert table.read().count() == 0
    first = snapshot_prices(price_rows(bars, end=D(2023, 1, 5)), f"{scratch}/stage1", table)
    assert first.count() == 2
    broken = spark.createDataFrame([("2023-01-09", "abc", "1", "2")], "Date string, AMZN string, GOOGL string, MSFT string")
    with pytest.raises(Exception):
        table.replace(broken.select(F.col("Date").cast("date").alias("Date"),
                                    *[F.col(c).cast("double").alias(c) for c in ("AMZN", "GOOGL", "MSFT")])
                      .where(F.raise_error(F.lit("failed load")).isNull()))
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(tuple(r) for r in first.collect())
    table.replace(spark.createDataFrame([], PRICES))
    assert table.read().count() == 0


def test_staged_load_fails_on_reordered_header_and_bad_values(spark, scratch):
    good = "Date,AMZN,GOOGL,MSFT\n2023-01-03,1.0,2.0,3.0\n"
    for name, text in [("order", "Date,MSFT,AMZN,GOOGL\n2023-01-03,1,2,3\n"), ("abc", good + "2023-01-04,abc,,\n"),
                       ("short", good + "2023-01-04,1.0\n")]:
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/part-0.csv", "w") as out:
            out.write(text)
        with pytest.raises(Exception):
            sinks.read_csv_folder(spark, f"{scratch}/{name}", PRICES).collect()


# Staged objects made up for the tests, with the kinds of damage a staging run can leave.
OBJECTS = [
    ("a", dt.datetime(2023, 3, 1), "Date,AMZN,GOOGL,MSFT\n2023-01-03,1.0,2.0,3.0\n2023-01-04,,,3.5\n"),
    ("b", dt.datetime(2023, 3, 2), "Date,AMZN,GOOGL,MSFT\r\n\"2023-01-03\",\"1\"\"\",2,3\r\n"),
    ("c", dt.datetime(2023, 3, 3), "Date,AMZN,GOOGL,MSFT\r\n\"2023-01-03\",1,2,3\r\n\r\n\n"),
    ("d", dt.datetime(2023, 3, 4), "Date,MSFT,AMZN,GOOGL\n2023-01-03,1,2,3\n"),
    ("e", dt.datetime(2023, 3, 5), "Date,AMZN,GOOGL,MSFT\n2023-01-03,1,2,3\n2023-01-04,1,2\n"),
    ("f", dt.datetime(2023, 3, 6), "Date,AMZN,GOOGL,MSFT\n2023-01-03,nan,2,3\n"),
    ("g", dt.datetime(2023, 3, 7), "Date,AMZN,GOOGL,MSFT\n"),
    ("h", dt.datetime(2023, 3, 8), "Date,AMZN,GOOGL,MSFT\n2023-02-30,1,2,3\n"),
    ("i", dt.datetime(2023, 3, 8), "Date,AMZN,GOOGL,MSFT\n2023-01-03,\"1\n\",2,3\n2023-01-04,x,2,3\n"),
    ("j", dt.datetime(2023, 3, 9), ""),
    ("k", dt.datetime(2023, 3, 9), '"Date",AMZN,GOOGL,MSFT\n2023-01-03,1,2,3\n'),
]


def test_staged_objects_load_or_reject(spark):
    objects = spark.createDataFrame([(b, "daily_prices.csv", c, x) for b, c, x in OBJECTS], schemas.STAGED)
    checked = staged_csv.checked_objects(objects)
    loaded = {(r["bucket"], r["row_no"]): tuple(r)[2:] for r in staged_csv.loaded_rows(checked).collect()}
    assert loaded == {("a", 1): (D(2023, 1, 3), 1.0, 2.0, 3.0), ("a", 2): (D(2023, 1, 4), None, None, 3.5),
                      ("c", 1): (D(2023, 1, 3), 1.0, 2.0, 3.0)}
    rejects = {r["bucket"]: (r["line_no"], r["reason"]) for r in staged_csv.rejected_objects(checked).collect()}
    assert rejects == {"b": (2, "bad_value"), "d": (1, "bad_header"), "e": (3, "bad_field_count"),
                       "f": (2, "bad_value"), "h": (2, "bad_value"), "i": (2, "bad_value"), "j": (1, "bad_header"),
                       "k": (1, "bad_header")}


def test_split_records_keeps_quoted_newlines():
    fields, lines, broken, header = staged_csv.split_records('a,b\r\n"x\ny","q""z"\n\n')
    assert fields == [["a", "b"], ["x\ny", 'q"z']] and lines == [1, 2] and not broken and header == "a,b"
    assert staged_csv.split_records('a\n"open')[2]


def _python_load(content: str):
    """('ok', rows) or ('bad', line, reason) for one staged object, by the loading rules."""
    import csv
    import io
    import re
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
    rows = []
    for n, (line, record) in enumerate(records[1:], start=1):
        if record is None or len(record) != 4:
            return ("bad", line, "bad_field_count")
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", record[0]):
                raise ValueError(record[0])
            day = dt.date.fromisoformat(record[0])
        except ValueError:
            return ("bad", line, "bad_value")
        number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if not all(x == "" or re.fullmatch(number, x) for x in record[1:]):
            return ("bad", line, "bad_value")
        rows.append((n, day) + tuple(None if x == "" else float(x) for x in record[1:]))
    return ("ok", rows)


FIELDS = ["2023-01-03", "2023-02-29", "2023-13-01", "2023-1-3", '"2023-01-04"', "", "1.5", "-2", "+3.", ".5",
          "1e3", "abc", "nan", "NaN", '"1,5"', '"7"', " 1", "inf", "0", "12345678901234567890"]


@settings(max_examples=8, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.lists(st.lists(st.sampled_from(FIELDS), min_size=2, max_size=5), max_size=4),
                          st.sampled_from(["\n", "\r\n"]), st.booleans()), min_size=1, max_size=12))
def test_random_staged_objects_load_like_the_rules(spark, objects):
    texts = []
    for lines, end, trailing_blank in objects:
        body = [",".join(["Date", "AMZN", "GOOGL", "MSFT"])] + [",".join(line) for line in lines]
        texts.append(end.join(body) + end + (end if trailing_blank else ""))
    frame = spark.createDataFrame([(f"b{i}", "daily_prices.csv", dt.datetime(2023, 3, 1), x)
                                   for i, x in enumerate(texts)], schemas.STAGED)
    checked = staged_csv.checked_objects(frame)
    loaded = {(r["bucket"], r["row_no"]): tuple(r)[2:] for r in staged_csv.loaded_rows(checked).collect()}
    rejected = {r["bucket"]: (r["line_no"], r["reason"]) for r in staged_csv.rejected_objects(checked).collect()}
    for i, text in enumerate(texts):
        want = _python_load(text)
        if want[0] == "ok":
            assert f"b{i}" not in rejected, text
            assert [v for k, v in sorted(loaded.items()) if k[0] == f"b{i}"] == [r[1:] for r in want[1]], text
        else:
            assert rejected.get(f"b{i}") == want[1:], text


@settings(max_examples=8, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.too_slow])
@given(st.dictionaries(
    st.tuples(st.sampled_from([D(2022, 12, 31), D(2023, 1, 1), D(2023, 1, 2), D(2023, 6, 1), D(2023, 12, 31)]),
              st.sampled_from(["MSFT", "AMZN", "GOOGL", "msft", "AAA"]),
              st.sampled_from([dt.datetime(2023, 1, 1, h) for h in range(4)])),
    st.tuples(st.sampled_from([1.0, 2.5, float("nan"), None, -3.0]), st.integers(min_value=1, max_value=3)),
    max_size=40))
def test_random_bars_pivot_like_the_rules(spark, bars):
    rows = [(d, tk, price, fetched) for (d, tk, fetched), (price, copies) in bars.items() for _ in range(copies)]
    got = {r["Date"]: tuple(r)[1:] for r in price_rows(bars_frame(spark, rows), end=D(2023, 12, 31)).collect()}
    latest = {}
    for (d, tk, fetched), (price, _) in bars.items():
        if tk in ("MSFT", "AMZN", "GOOGL") and D(2023, 1, 1) <= d < D(2023, 12, 31):
            if (d, tk) not in latest or fetched > latest[(d, tk)][0]:
                latest[(d, tk)] = (fetched, None if price is None or math.isnan(price) else price)
    want = {}
    for (d, tk), (_, price) in latest.items():
        want.setdefault(d, {})[tk] = price
    assert got == {d: (v.get("AMZN"), v.get("GOOGL"), v.get("MSFT")) for d, v in want.items()}
