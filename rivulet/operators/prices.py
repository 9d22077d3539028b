"""Steps over daily price bars: restrict, pick a measure, and align tickers on date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import as_of_date
from rivulet.operators.columns import quoted
from rivulet.operators.joins import join_small, materialize
from rivulet.operators.ordered import number_rows

# The tickers the price snapshot tracks, and the measure it keeps.
DEFAULT_TICKERS = ("MSFT", "AMZN", "GOOGL")
DEFAULT_MEASURE = "adj_close"
# First day of the snapshot range, and of its second deployment.
DEFAULT_START = dt.date(2023, 1, 1)
FEBRUARY_START = dt.date(2023, 2, 1)


def _date(value) -> Column:
    if value is None:
        return as_of_date()
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def filter_tickers(bars: DataFrame, tickers=DEFAULT_TICKERS) -> DataFrame:
    """Rows whose ticker equals one of ``tickers`` exactly; the IN list reaches the Parquet scan."""
    return bars.where(F.col("ticker").isin(list(tickers)))


def filter_dates(bars: DataFrame, start=DEFAULT_START, end=None, date: str = "bar_date") -> DataFrame:
    """Rows with ``start <= date < end``; ``end`` defaults to the run date at UTC (``as_of_date``)."""
    return bars.where((F.col(date) >= _date(start)) & (F.col(date) < _date(end)))


def select_measure(bars: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Keep one measure of each bar under the name ``price``."""
    return bars.select("bar_date", "ticker", "fetched_at", F.col(measure).alias("price"))


def pivot_prices(bars: DataFrame, tickers=DEFAULT_TICKERS, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """One row per date on which any of ``tickers`` has a bar; ``Date`` then one column per ticker in
    alphabetical order.

    A cell is the measure of that date and ticker's most recently fetched bar (``max_by`` over the fetch
    time); NaN, NULL or no bar give NULL. This equals a full outer join of the per-ticker series on date, done
    as one hash aggregation grouped by date with partial aggregation before the exchange.
    """
    tickers = sorted(set(tickers))
    price = F.when(~F.isnan(measure), F.col(measure))

    def latest(ticker: str) -> Column:
        mine = F.col("ticker") == F.lit(ticker)
        return F.max_by(F.when(mine, price), F.when(mine, F.col("fetched_at")))

    return (filter_tickers(bars, tickers)
            .groupBy(F.col("bar_date").alias("Date"))
            .agg(*[latest(t).cast("double").alias(t) for t in tickers]))


def latest_prices(bars: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """One row per ticker and date with the ``price`` of the bar fetched last, and when: ``fetched_at``."""
    return bars.groupBy("ticker", "bar_date").agg(F.max_by(measure, "fetched_at").alias("price"), F.max("fetched_at").alias("fetched_at"))


def missing_bars(bars: DataFrame) -> DataFrame:
    """Bars that should be fetched again: ``ticker, bar_date, reason, last_fetched_at``.

    A ticker should have a price on every trading day, a date on which any ticker has a bar, between its own first and last
    bar. It is 'absent' without a bar on that day, and has 'no_price' if the latest one holds NULL or NaN.
    """
    latest = materialize(latest_prices(bars))
    trading_days = latest.select("bar_date").distinct()
    own = latest.groupBy("ticker").agg(F.explode(F.sequence(F.min("bar_date"), F.max("bar_date"))).alias("bar_date"))
    absent = (join_small(own, trading_days, "bar_date").join(latest, ["ticker", "bar_date"], "left_anti")
              .select("ticker", "bar_date", F.lit("absent").alias("reason"), F.lit(None).cast("timestamp").alias("last_fetched_at")))
    unpriced = latest.where(F.col("price").isNull() | F.isnan("price"))
    return absent.unionByName(unpriced.select("ticker", "bar_date", F.lit("no_price").alias("reason"), F.col("fetched_at").alias("last_fetched_at")))


def price_indicators(bars: DataFrame, days: int = 20) -> DataFrame:
    """Each ticker's prices by date with the return since the date before, and the moving average of ``days`` prices and
    sample standard deviation of ``days`` returns, NULL until there are so many. Dates without a finite price above 0 are
    skipped."""
    price = F.col("price")
    priced = latest_prices(bars).where((price > 0) & (price < float("inf")))
    by_date = Window.partitionBy("ticker").orderBy("bar_date")
    recent = by_date.rowsBetween(1 - days, 0)
    full = lambda value, result: F.when(F.count(value).over(recent) == days, result.over(recent))
    returns = priced.withColumn("daily_return", price / F.lag("price").over(by_date) - 1)
    return returns.select("ticker", "bar_date", price.alias("adj_close"), "daily_return",
                          full("price", F.avg("price")).alias(f"average_{days}"),
                          full("daily_return", F.stddev_samp("daily_return")).alias(f"volatility_{days}"))


def price_versions(fetches: DataFrame) -> DataFrame:
    """The versions of each ticker's price on each date, from ``ticker, bar_date, adj_close, fetched_at``.

    A fetch opens a version if it is the first or its price differs from that of the fetch before; NULL and NaN both mean no
    price. A version is valid until the next one; ``valid_to`` is NULL for the last. Repeated fetches count once.
    """
    price = F.when(~F.isnan("adj_close"), F.col("adj_close")).alias("adj_close")
    by_fetch = Window.partitionBy("ticker", "bar_date").orderBy("fetched_at")
    changes = (F.row_number().over(by_fetch) == 1) | ~F.col("adj_close").eqNullSafe(F.lag("adj_close").over(by_fetch))
    opened = fetches.select("ticker", "bar_date", price, "fetched_at").withColumn("_opens", changes).where("_opens")
    return opened.select("ticker", "bar_date", "adj_close", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(by_fetch).alias("valid_to"))


def with_fetches(history: DataFrame, bars: DataFrame) -> DataFrame:
    """``history``, as ``price_versions`` gives it, after the later fetches in ``bars``. Versions that have ended pass by
    unchanged; only the valid ones are compared with the new prices."""
    valid = history.where(F.col("valid_to").isNull()).withColumnRenamed("valid_from", "fetched_at").drop("valid_to")
    fetches = valid.unionByName(bars.select("ticker", "bar_date", "adj_close", "fetched_at"))
    return history.where(F.col("valid_to").isNotNull()).unionByName(price_versions(fetches))


def order_by_date(prices: DataFrame) -> DataFrame:
    """Number the price rows by ascending ``Date`` (dates are unique after the pivot), as ``row_no``."""
    numbered = number_rows(prices, ["Date"], [F.trunc("Date", "month")])
    return numbered.select("row_no", *[quoted(c) for c in prices.columns])
