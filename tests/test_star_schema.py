"""The star schema on a few invented cleansed rows, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from kiln.plans import gold

DAY = dt.date(2013, 5, 1)


def _star(spark):
    customers = spark.createDataFrame(
        [("9", "CU9", "Ann", "Lee", "Single", "N/A", DAY), ("10", "CU10", "Bo", "Ray", "Married", "Male", DAY), ("11", "CU11", "Cy", "Fox", "Single", "N/A", None)],
        "cst_id string, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    demographics = spark.createDataFrame([("cu9 ", DAY, "Female"), ("CU10", None, "Female")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("CU9", "Germany"), ("CU9", "France")], "cid string, cntry string")
    products = spark.createDataFrame(
        [("1", "CA_TE", "TN_1", "Tent", 5, "Road", DAY, None), ("2", "CA_XX", "TN_2", "Tarp", 6, "Road", dt.date(2012, 1, 1), None), ("3", "CA_TE", "TN_1", "Old tent", 4, "Road", dt.date(2011, 1, 1), DAY)],
        "prd_id string, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    categories = spark.createDataFrame([("ca_te", "Camping", "Tents", "No")], "id string, cat string, subcat string, maintenance string")
    return gold.dim_customers(customers, demographics, locations), gold.dim_products(products, categories)


def test_customers(spark):
    """Keys follow the id as text; a customer with two locations appears twice; ERP gender only fills gaps."""
    rows = _star(spark)[0].orderBy("customer_key").select("customer_key", "customer_id", "country", "gender", "birthdate").collect()
    assert [tuple(r) for r in rows] == [
        (1, "10", None, "Male", None), (2, "11", None, "N/A", None), (3, "9", "France", "Female", DAY), (4, "9", "Germany", "Female", DAY),
    ]


def test_products(spark):
    """Only current versions, by start date; an unknown category leaves its columns NULL."""
    rows = _star(spark)[1].orderBy("product_key").select("product_key", "product_id", "category", "product_cost").collect()
    assert [tuple(r) for r in rows] == [(1, "2", None, 6), (2, "1", "Camping", 5)]


def test_fact_keeps_unmatched_lines(spark):
    sales = spark.createDataFrame(
        [("SO1", "tn_1 ", "10", DAY, None, None, 5, 1, 5), ("SO2", "ZZ", None, None, None, None, None, None, None)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int",
    )
    rows = gold.fact_sales(sales, *_star(spark)).orderBy("order_number").select("order_number", "customer_key", "product_key", "sales_amount").collect()
    assert [tuple(r) for r in rows] == [("SO1", 1, 2, 5), ("SO2", None, None, None)]


def test_stored_fact_is_not_joined_again(spark, scratch):
    customers, products = _star(spark)
    sales = spark.createDataFrame(
        [("SO1", "TN_1", "10", DAY, None, None, 5, 1, 5), ("SO2", None, "11", None, None, None, None, 2, None)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int",
    )
    warehouse = gold.Warehouse({}, "2026-01-01 00:00:00")
    warehouse.__dict__.update(silver={"crm_sales_details": sales}, dim_customers=customers, dim_products=products)
    joined = warehouse.fact_sales
    warehouse.store_fact(f"{scratch}/fact")
    assert sorted(map(str, warehouse.fact_sales.collect())) == sorted(map(str, joined.collect()))
    assert "Join" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in warehouse.fact_sales._jdf.queryExecution().optimizedPlan().toString()
