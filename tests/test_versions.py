"""Versions of tables, keys given later, and reports of past runs, on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from kiln.plans.run_versions import  sales_by_country


def _load(spark, customers, products):
    return spark.createDataFrame([(c,) for c in customers], "customer_id STRING"), spark.createDataFrame(products, "product_id STRING, product_key LONG")


def test_sales_by_country_of_a_run(spark):
    customers = spark.createDataFrame([(1, "France"), (2, "France"), (3, None)], "customer_key LONG, country STRING")
    fact = spark.createDataFrame([(1, 10), (1, None), (None, 5), (3, None)], "customer_key LONG, sales_amount INT")
    assert sorted(map(tuple, sales_by_country(customers, fact).collect()), key=str) == [("France", 2, 2, 10), (None, 1, 2, 5)]
    assert sales_by_country(customers, fact.limit(0)).filter("country = 'France'").collect() == [("France", 2, 0, None)]
