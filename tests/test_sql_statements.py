"""Jobs compared with the SQL that states what they return, run by DuckDB over the landed tables."""

import pytest

from rivulet.plans import counts, messages, prices
from tests.conftest import tables_dir
from tests.sqlcheck import assert_same

CASES = [
    (messages.tumble, messages.TUMBLE_SQL),
    (counts.allow_lateness, counts.ALLOW_LATENESS_SQL),
    (prices.read_bars, prices.READ_BARS_SQL),
    (prices.filter_tickers, prices.FILTER_TICKERS_SQL),
    (prices.filter_dates, prices.FILTER_DATES_SQL),
    (prices.select_measure, prices.SELECT_MEASURE_SQL),
    (prices.pivot_prices, prices.PIVOT_PRICES_SQL),
    (prices.price_snapshot, prices.PIVOT_PRICES_SQL),
    (prices.price_snapshot_from_february, prices.PIVOT_PRICES_FROM_FEBRUARY_SQL),
    (prices.order_by_date, prices.ORDER_BY_DATE_SQL),
    (prices.missing_bars, prices.MISSING_BARS_SQL),
    (prices.price_indicators, prices.PRICE_INDICATORS_SQL),
    (prices.price_history, prices.PRICE_HISTORY_SQL),
    (prices.write_csv, prices.ORDER_BY_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_its_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same(job(spark, folder), folder, sql)
