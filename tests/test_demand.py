"""The demand forecast on small invented sales."""

from __future__ import annotations

import datetime as dt

import pytest

from kiln.plans import demand

FACT = "product_key LONG, order_date DATE, quantity INT"


def _sales(months, units):
    """One line per product and month: ``units(product, year, month)``."""
    return [(p, dt.date(y, m, 1 + p), units(p, y, m)) for p in (1, 2, 3) for y, m in months]


def test_forecast_learns_the_season_and_ignores_the_future(spark, scratch):
    past = [(y, m) for y in (2011, 2012, 2013) for m in range(1, 13)]
    seasonal = lambda p, y, m: 100 * p if m in (3, 4) else 10 * p
    rows = _sales(past, seasonal) + [(None, dt.date(2013, 1, 1), 5), (4, None, 5), (5, dt.date(2014, 2, 1), 5), (6, dt.date(2010, 1, 1), None)]
    future = [(1, dt.date(2014, 3, 9), 70), (1, dt.date(2014, 3, 9), None), (1, dt.date(2014, 7, 1), 9)]
    results = []
    for name, lines in (("with", rows + future), ("without", rows)):
        found = demand.demand_forecast(spark.createDataFrame(lines, FACT), f"{scratch}/{name}").collect()
        results.append({(r.product_key, r.month): r for r in found})
    with_future, without = results
    assert set(with_future) == {(p, dt.date(2014, m, 1)) for p in (1, 2, 3, 6) for m in range(1, 7)}
    assert {k: r.forecast for k, r in with_future.items()} == pytest.approx({k: r.forecast for k, r in without.items()})
    assert with_future[1, dt.date(2014, 3, 1)].units == 70 and without[1, dt.date(2014, 3, 1)].units == 0
    for (product, month), r in without.items():
        assert r.forecast == pytest.approx(0 if product == 6 else seasonal(product, 2014, month.month), abs=3 * product)


def test_without_a_past_the_average_stands(spark, scratch):
    fact = spark.createDataFrame([(1, dt.date(2013, 12, 5), 24)], FACT)
    assert {r.forecast for r in demand.demand_forecast(fact, f"{scratch}/model", learn_from=("2012-01-01",)).collect()} == {2.0}
    assert demand.demand_forecast(fact.limit(0), f"{scratch}/none").collect() == []
