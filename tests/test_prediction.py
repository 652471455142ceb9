"""Forecast ranges: how many outcomes they hold, and that they rest on the past alone."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from snaplake.plans import prediction as P
from snaplake.sources.tables import read_history
from tests.support import assert_same_rows, data_dir, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_portfolios_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(P.run_momentum_portfolios(spark, folder), duck_rows(folder, P.MOMENTUM_PORTFOLIOS_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_ranges_hold_four_fifths_of_outcomes(spark, scale):
    got = P.run_price_range_forecast(spark, data_dir(scale)).toPandas()
    assert ((got.low > 0) & (got.low <= got.high)).all() and not got.duplicated(["quote_id", "as_of"]).any()
    known = got[got.actual.notna()]
    below, above = (known.actual < known.low).mean(), (known.actual > known.high).mean()
    assert len(known) >= 1000 and min(below, above) >= 0.04 and 0.7 <= 1 - below - above <= 0.9


def test_later_quotes_change_no_earlier_forecast(spark):
    quotes = read_history(spark, data_dir("sf0.001"), "quote")
    days = sorted(r[0] for r in P.price_range_forecast(quotes).select("as_of").distinct().collect())
    cut = days[len(days) // 2]
    ranges = ["quote_id", "as_of", "target_day", "low", "high"]
    whole = P.price_range_forecast(quotes).where(f"as_of <= '{cut}'").select(*ranges)
    past = P.price_range_forecast(quotes.where(f"last_updated < date_add('{cut}', 1)")).select(*ranges)
    assert_same_rows(past, spark_rows(whole), digits=15)


def test_a_close_needs_sixty_earlier_ones(spark):
    from snaplake.schemas import QUOTE_COLUMNS, QUOTE_SCHEMA

    def quote(asset, day, price):
        at = dt.datetime(2024, 1, 1, 12) + dt.timedelta(day)
        row = {"quote_id": asset, "price": price, "last_updated": at, "ins_date": at.date()}
        return tuple(row.get(c) for c in QUOTE_COLUMNS)

    # Asset 1 never moves and skips a day; asset 2 is a close short; asset 3 had no price above zero.
    rows = ([quote(1, d, 5.0) for d in range(70) if d != 68] + [quote(2, d, 1.0 + d) for d in range(60)]
            + [quote(3, d, 0.0) for d in range(70)])
    got = P.price_range_forecast(spark.createDataFrame(rows, QUOTE_SCHEMA))
    first = dt.date(2024, 1, 1)
    expected = [(1, first + dt.timedelta(d), first + dt.timedelta(d + 7), 5.0, 5.0, 5.0 if d in (60, 62) else None)
                for d in range(60, 70) if d != 68]
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns, dtype=object))
