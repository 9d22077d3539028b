"""Jobs over daily price bars and staged CSV objects: the price snapshot and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.operators import prices as ops
from rivulet.operators.joins import materialize
from rivulet.session import scratch_path
from rivulet.sources import sinks
from rivulet.sources import staged_csv, staging
from rivulet.sources.snapshot import SnapshotTable
from rivulet.sources.tables import read_bars as read_bar_table
from rivulet.sources.tables import read_staged_objects


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar with date, ticker, close and adjusted close; the other measures are not read."""
    return read_bar_table(spark, tables_dir).select("bar_date", "ticker", "close", "adj_close")


def filter_tickers(spark: SparkSession, tables_dir: str, tickers=ops.DEFAULT_TICKERS) -> DataFrame:
    """Bars of the requested tickers, repeats and revisions included."""
    return ops.filter_tickers(read_bar_table(spark, tables_dir), tickers)


def filter_dates(spark: SparkSession, tables_dir: str, start=ops.DEFAULT_START, end=None) -> DataFrame:
    """Bars with ``start <= bar_date < end``; ``end`` defaults to the run date."""
    return ops.filter_dates(read_bar_table(spark, tables_dir), start, end)


def select_measure(spark: SparkSession, tables_dir: str, measure: str = ops.DEFAULT_MEASURE) -> DataFrame:
    """Every bar with one measure, named ``price``."""
    return ops.select_measure(read_bar_table(spark, tables_dir), measure)


def price_rows(bars: DataFrame, tickers=ops.DEFAULT_TICKERS, measure: str = ops.DEFAULT_MEASURE,
               start=ops.DEFAULT_START, end=None) -> DataFrame:
    """The wide price table of ``bars``: dates in range, one column per ticker."""
    return ops.pivot_prices(ops.filter_dates(bars, start, end), tickers, measure)


def pivot_prices(spark: SparkSession, tables_dir: str, tickers=ops.DEFAULT_TICKERS,
                 measure: str = ops.DEFAULT_MEASURE, start=ops.DEFAULT_START, end=None) -> DataFrame:
    """One row per date in range on which a requested ticker has a bar; one price column per ticker."""
    return price_rows(read_bar_table(spark, tables_dir), tickers, measure, start, end)


def order_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price rows numbered by ascending date, the order they are written out in."""
    return ops.order_by_date(pivot_prices(spark, tables_dir))


def write_csv(spark: SparkSession, tables_dir: str, stage_path: str | None = None) -> DataFrame:
    """Stage the price rows as a CSV folder and read the data lines back in file order, numbered."""
    stage_path = stage_path or scratch_path(spark, "price-stage")
    sinks.write_csv(pivot_prices(spark, tables_dir), stage_path)
    return sinks.read_csv_in_file_order(spark, stage_path, schemas.price_table(ops.DEFAULT_TICKERS))


def snapshot_prices(prices: DataFrame, stage_path: str, snapshot: SnapshotTable) -> DataFrame:
    """Stage ``prices`` as CSV, load the staged CSV against the snapshot schema (header checked, any bad line
    fails the load), and replace the snapshot with it. A failed run leaves the previous snapshot current."""
    sinks.write_csv(prices, stage_path)
    loaded = sinks.read_csv_folder(prices.sparkSession, stage_path, snapshot.schema)
    snapshot.replace(loaded)
    return snapshot.read()


def price_snapshot(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None,
                   start=ops.DEFAULT_START, end=None, tickers=ops.DEFAULT_TICKERS) -> DataFrame:
    """The daily snapshot job: pivot the bars, stage them as CSV in a folder of this run, load the CSV and
    replace the snapshot table as a whole; returns the snapshot."""
    schema = schemas.price_table(tickers)
    snapshot = SnapshotTable(spark, snapshot_path or scratch_path(spark, "price-snapshot"), schema)
    prices = pivot_prices(spark, tables_dir, tickers, ops.DEFAULT_MEASURE, start, end)
    return snapshot_prices(prices, scratch_path(spark, "price-stage"), snapshot)


def price_snapshot_from_february(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None,
                                 end=None) -> DataFrame:
    """The second deployment of the snapshot job, whose range starts on 2023-02-01."""
    return price_snapshot(spark, tables_dir, snapshot_path, start=ops.FEBRUARY_START, end=end)


def read_staged_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every staged object that loads, typed, with its bucket and line position."""
    checked = staged_csv.checked_objects(read_staged_objects(spark, tables_dir))
    return staged_csv.loaded_rows(checked)


def staged_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged objects that load nothing, with the first bad line and why."""
    return staged_csv.rejected_objects(staged_csv.checked_objects(read_staged_objects(spark, tables_dir)))


def latest_loadable(checked: DataFrame) -> DataFrame:
    """The one object whose load is the last to succeed when objects load in ``created_at`` order (ties by
    bucket); no row when none loads."""
    good = checked.where(F.col("reason").isNull())
    return good.agg(F.max(F.struct("created_at", "bucket")).alias("_last")).select(
        F.col("_last.bucket").alias("bucket")).where(F.col("bucket").isNotNull())


def replace_price_snapshot(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Load the staged objects run by run into a snapshot table and return the table afterwards.

    Each successful load replaces the whole table and a failed load changes nothing, so the table ends as
    the rows of the last object that loads. Loads that a later successful load replaces are never visible
    once the run is over, so the job commits only that final replacement, atomically. When no object loads, the
    snapshot stays as it was.
    """
    schema = schemas.price_table(ops.DEFAULT_TICKERS)
    snapshot = SnapshotTable(spark, snapshot_path or scratch_path(spark, "staged-snapshot"), schema)
    objects = read_staged_objects(spark, tables_dir)
    last = latest_loadable(staged_csv.checked_objects(objects)).first()
    if last is not None:
        loaded = staged_csv.loaded_rows(staged_csv.checked_objects(objects.where(F.col("bucket") == last["bucket"])))
        snapshot.replace(loaded.orderBy("row_no").select(*schema.fieldNames()))
    return snapshot.read()


def clear_staging(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None,
                  staging_path: str | None = None) -> DataFrame:
    """Load all staged runs, each from a staging area of its own, and remove the areas of the runs that load.

    A run that loads replaces the snapshot table, so the table ends as the last of them, in order of ``created_at`` (ties:
    bucket); only that version is written. A run that fails changes nothing and keeps its area. The areas are folders of
    ``staging_path``, which must not exist before. Returns one row per run: whether it ``loaded``, its ``row_count`` (NULL
    if it failed), and whether its area is left.
    """
    schema = schemas.price_table(ops.DEFAULT_TICKERS)
    snapshot = SnapshotTable(spark, snapshot_path or scratch_path(spark, "staged-snapshot"), schema)
    areas = staging.StagingAreas(spark, staging_path or scratch_path(spark, "staging"))
    objects = read_staged_objects(spark, tables_dir)
    areas.stage(objects, "bucket", "content")
    checked = staged_csv.checked_objects(areas.read())
    loads = F.col("reason").isNull()
    outcome = checked.select("bucket", "area", loads.alias("loaded"), F.when(loads, F.size("records")).cast("bigint").alias("row_count"))
    runs = materialize(objects.select("bucket", "created_at").join(outcome, "bucket"))
    last = runs.where("loaded").select(F.max_by("area", F.struct("created_at", "bucket"))).first()[0]
    if last is not None:
        rows = staged_csv.loaded_rows(staged_csv.checked_objects(areas.read(last)))
        snapshot.replace(rows.orderBy("row_no").select(*schema.fieldNames()))
    areas.remove(runs.where("loaded"))
    left = areas.left().withColumn("staging_left", F.lit(True))
    return runs.join(left, "area", "left").select("bucket", "created_at", "loaded", "row_count",
                                                  F.coalesce("staging_left", F.lit(False)).alias("staging_left"))


def missing_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily bar the price download still owes, so that gaps can be fetched again instead of the whole history."""
    return ops.missing_bars(read_bar_table(spark, tables_dir))


def price_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns, 20-day moving averages and 20-day volatility of every ticker."""
    return ops.price_indicators(read_bar_table(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Bring a table of all price versions up to date, so that the prices known at any past time can be read from it.

    Only bars fetched since the run before are taken in, so a repeated run changes nothing. The table is replaced as a
    whole; a failed run leaves the previous one.
    """
    table = SnapshotTable(spark, history_path or scratch_path(spark, "price-history"), schemas.PRICE_HISTORY)
    latest = lambda rows, time: rows.agg(F.unix_micros(F.max(time))).first()[0]
    history, bars = table.read(), read_bar_table(spark, tables_dir)
    taken = latest(history, "taken_until")
    if taken is not None:
        bars = bars.where(F.col("fetched_at") > F.timestamp_micros(F.lit(taken)))
    until = latest(bars, "fetched_at")
    if until is not None:
        bars = bars.where(F.col("fetched_at") <= F.timestamp_micros(F.lit(until)))  # what lands meanwhile is for the next run
        table.replace(ops.with_fetches(history.drop("taken_until"), bars).withColumn("taken_until", F.timestamp_micros(F.lit(until))))
    return table.read().drop("taken_until")


# What the price jobs return, stated in SQL for DuckDB; the run date is DuckDB's current_date.
READ_BARS_SQL = "SELECT bar_date, ticker, close, adj_close FROM daily_bars"
FILTER_TICKERS_SQL = "SELECT * FROM daily_bars WHERE ticker IN ('MSFT', 'AMZN', 'GOOGL')"
FILTER_DATES_SQL = "SELECT * FROM daily_bars WHERE bar_date >= DATE '2023-01-01' AND bar_date < current_date"
SELECT_MEASURE_SQL = "SELECT bar_date, ticker, fetched_at, adj_close AS price FROM daily_bars"
PIVOT_PRICES_SQL = """
WITH latest AS (
    SELECT bar_date, ticker, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS price,
           row_number() OVER (PARTITION BY bar_date, ticker ORDER BY fetched_at DESC) AS pick
    FROM daily_bars
    WHERE ticker IN ('MSFT', 'AMZN', 'GOOGL') AND bar_date >= DATE '2023-01-01' AND bar_date < current_date
)
SELECT bar_date AS "Date",
       max(price) FILTER (WHERE ticker = 'AMZN') AS "AMZN",
       max(price) FILTER (WHERE ticker = 'GOOGL') AS "GOOGL",
       max(price) FILTER (WHERE ticker = 'MSFT') AS "MSFT"
FROM latest WHERE pick = 1 GROUP BY bar_date
"""
PIVOT_PRICES_FROM_FEBRUARY_SQL = PIVOT_PRICES_SQL.replace("DATE '2023-01-01'", "DATE '2023-02-01'")
LATEST_PRICES_SQL = """
    SELECT ticker, bar_date, adj_close AS price, fetched_at,
           row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC) AS pick
    FROM daily_bars
"""
MISSING_BARS_SQL = f"""
WITH latest AS (SELECT * FROM ({LATEST_PRICES_SQL}) WHERE pick = 1), days AS (SELECT DISTINCT bar_date FROM latest),
own AS (SELECT ticker, min(bar_date) AS first, max(bar_date) AS last FROM latest GROUP BY ticker)
SELECT own.ticker, days.bar_date, CASE WHEN latest.ticker IS NULL THEN 'absent' ELSE 'no_price' END AS reason,
       latest.fetched_at AS last_fetched_at
FROM own JOIN days ON days.bar_date BETWEEN own.first AND own.last
LEFT JOIN latest ON latest.ticker = own.ticker AND latest.bar_date = days.bar_date
WHERE latest.price IS NULL OR isnan(latest.price)
"""
PRICE_INDICATORS_SQL = f"""
WITH returns AS (
    SELECT ticker, bar_date, price, price / lag(price) OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS daily_return
    FROM ({LATEST_PRICES_SQL}) WHERE pick = 1 AND price > 0 AND isfinite(price)
)
SELECT ticker, bar_date, price AS adj_close, daily_return,
       CASE WHEN count(price) OVER recent = 20 THEN avg(price) OVER recent END AS average_20,
       CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent END AS volatility_20
FROM returns WINDOW recent AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING)
"""
PRICE_HISTORY_SQL = """
WITH fetches AS (
    SELECT DISTINCT ticker, bar_date, fetched_at, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS price FROM daily_bars
), compared AS (
    SELECT *, row_number() OVER fetched AS n, lag(price) OVER fetched AS before
    FROM fetches WINDOW fetched AS (PARTITION BY ticker, bar_date ORDER BY fetched_at)
)
SELECT ticker, bar_date, price AS adj_close, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at) AS valid_to
FROM compared WHERE n = 1 OR price IS DISTINCT FROM before
"""
ORDER_BY_DATE_SQL = f'SELECT row_number() OVER (ORDER BY "Date") AS row_no, * FROM ({PIVOT_PRICES_SQL})'


def bar_revisions(spark: SparkSession, tables_dir: str, measure: str = ops.DEFAULT_MEASURE) -> DataFrame:
    """Bars fetched at more than one time for the same date and ticker, with the first and the latest value of
    ``measure``; the snapshot keeps the latest. Exact repeats of one fetch are not revisions."""
    bars = read_bar_table(spark, tables_dir)
    versions = (bars.groupBy("bar_date", "ticker")
                .agg(F.count(F.lit(1)).alias("fetches"), F.countDistinct("fetched_at").alias("versions"),
                     F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"),
                     F.min_by(measure, "fetched_at").alias("first_value"),
                     F.max_by(measure, "fetched_at").alias("latest_value")))
    return versions.where(F.col("versions") > 1)
