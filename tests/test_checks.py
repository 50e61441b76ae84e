"""Quality suites: what each check stores, and rule violations planted in an invented star schema."""

from __future__ import annotations

import datetime as dt
import os

from kiln.plans import checks as K
from kiln.plans.gold import Warehouse
from kiln.sources.schemas import GOLD


def test_suite_stores_findings_and_counts_whole_tables(spark, scratch):
    found = {r.check_name: r for r in K.run_suite(spark, {"bad_ids": spark.range(3), "all_rows": spark.range(7)}, "silver", scratch).collect()}
    assert (found["bad_ids"].rows_found, found["bad_ids"].kind) == (3, "check")
    assert spark.read.parquet(found["bad_ids"].stored_at).count() == 3
    assert (found["all_rows"].rows_found, found["all_rows"].kind, found["all_rows"].stored_at) == (7, "profile", None)
    assert os.listdir(os.path.join(scratch, "silver")) == ["bad_ids"]


def test_planted_violations(spark):
    day = dt.date(2012, 1, 1)
    star = Warehouse({}, "2026-01-01 00:00:00")
    customers = [(1, "1", "CU1", "A", "B", "Germany", "Single", "Male", day, day), (2, "1", None, "A", "B", "Germany", "?", "Male", dt.date(1900, 1, 1), day)]
    products = [(1, "1", "P1", "C", "Tent", "Camping", "Tents", "No", "Road", -1, day)]
    sales = [("SO1", 1, 1, day, day, day, 4, 2, 2), ("SO1", 1, 1, day, dt.date(2011, 1, 1), day, 5, 2, 2), ("SO2", None, 1, None, None, None, 0, 0, 2)]
    star.__dict__.update(
        dim_customers=spark.createDataFrame(customers, GOLD["dim_customers"]),
        dim_products=spark.createDataFrame(products, GOLD["dim_products"]),
        fact_sales=spark.createDataFrame(sales, GOLD["fact_sales"]),
    )
    found = {(r.table_name, r.rule): r.violations for r in K.contract_violations(star).collect() if r.violations}
    assert found == {
        ("dim_customers", "customer_number not null"): 1,
        ("dim_customers", "marital_status in domain"): 1,
        ("dim_customers", "birthdate on or after 1925-01-01"): 1,
        ("dim_customers", "one row per customer_id"): 1,
        ("dim_products", "product_cost not negative"): 1,
        ("fact_sales", "customer_key not null"): 1,
        ("fact_sales", "order_date not null"): 1,
        ("fact_sales", "shipping_date not before order_date"): 1,
        ("fact_sales", "sales_amount positive"): 1,
        ("fact_sales", "quantity positive"): 1,
        ("fact_sales", "sales_amount = quantity x price"): 1,
        ("fact_sales", "one line per order_number and product_key"): 1,
    }
