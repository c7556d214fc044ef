"""Daily series, history audit and fall forecast: SQL over whole tables, and the laws they keep."""

import datetime as dt

import pytest

from pricewatch import jobs
from pricewatch.operators import forecast, market_watch, price_series
from pricewatch.sources.tables import Tables
from tests.compare import check_against_sql
from tests.conftest import tables_dir

CASES = {
    "daily_prices": price_series.DAILY_PRICES_SQL,
    "audit_history": price_series.AUDIT_HISTORY_SQL,
    "fall_forecast": forecast.FALLS_SQL,
}
HISTORY = "market string, good_id string, title string, price_from int, url string, load_date string, load_time string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    where = tables_dir(scale)
    assert check_against_sql(getattr(jobs, name)(spark, where), where, CASES[name]) is None


def test_days_between_loads_and_bad_dates(spark):
    rows = [("m", "a", None, p, "u", d, t) for p, d, t in [
        (10, "20260227", "10:00"), (12, "20260227", "12:00"), (11, "20260227", "12:00"), (8, "20260302", None),
        (0, "20260303", "10:00"), (None, "20260303", "10:00"), (7, "20260230", "10:00"), (7, "2026-3-1", "10:00"), (7, None, None)]]
    rows += [("m", "b", None, 5, "u", "20260303", "09:00")] * 2
    got = {(r.good_id, r.day): (r.price, r.low, r.high) for r in price_series.daily_prices(spark.createDataFrame(rows, HISTORY)).collect()}
    day = dt.date(2026, 2, 27)
    assert got == {("a", day): (11, 10, 11), ("a", day + dt.timedelta(1)): (11, 11, 11), ("a", day + dt.timedelta(2)): (11, 11, 11),
                   ("a", day + dt.timedelta(3)): (8, 8, 11), ("a", day + dt.timedelta(4)): (8, 8, 8), ("b", day + dt.timedelta(4)): (5, 5, 5)}


def test_forecast_beats_the_average_and_does_not_look_ahead(spark):
    obs = Tables(spark, tables_dir("sf0.1")).observations
    prices = market_watch.lowest_prices(obs)
    last = spark.createDataFrame([("market_a", 36), ("market_b", 36)], "market string, run_id int")
    rows = forecast.fall_forecast(prices, last).collect()
    known = [(r.fall_chance, r.fell) for r in rows if r.fell is not None]
    share = forecast.with_falls(prices).where("run_id <= 18 and fell is not null").selectExpr("avg(int(fell)) s").first().s
    assert len(known) >= 100 and all(0 <= r.fall_chance <= 1 for r in rows)
    assert sum((c - f) ** 2 for c, f in known) <= 0.9 * sum((share - f) ** 2 for _, f in known)
    then = forecast.fall_forecast(prices.where("run_id <= 27"), last.selectExpr("market", "run_id - 9 as run_id")).where("run_id = 27")
    assert ({(r.market, r.good_id): round(r.fall_chance, 12) for r in then.collect()}
            == {(r.market, r.good_id): round(r.fall_chance, 12) for r in rows if r.run_id == 27})


def test_forecast_without_any_past(spark):
    prices = spark.createDataFrame([("m", "a", 1, 10)], "market string, good_id string, run_id int, price int")
    last = prices.select("market", "run_id")
    assert [tuple(r) for r in forecast.fall_forecast(prices, last).collect()] == [("m", 1, "a", 10, 0.5, None)]
    assert forecast.fall_forecast(prices.limit(0), last).count() == 0
