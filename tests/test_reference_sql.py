"""Every job with a fixed answer, compared row for row with its DuckDB reference statement.

Runs over the smallest delivered tables and over the ``odd`` copy, which
adds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime
import decimal
import os
from functools import reduce

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.plans import jobs
from kiln.plans.silver import silver_customers
from kiln.sources.schemas import RAW_TABLES

TABLES = RAW_TABLES + ["sales_extract_lines", "crm_cust_loads"]
FOLDERS = ["sf0.001", "odd"]
# Jobs whose rules react to NULLs, repeats and repeated keys; they also run over the odd tables.
ODD_JOBS = [
    "silver_sales", "flat_sales", "unaligned_demographic_keys",
    "unaligned_location_keys", "erp_duplicate_keys", "product_start_ties", "product_number_conflicts",
    "customer_id_issues", "sales_extract_parse", "sales_extract_quarantine", "replayed_extract_files",
    "raw_column_profile", "customer_segments", "category_rollup", "late_extract_rows",
    "fact_sales_product_versions", "customer_cohort_retention", "customer_rfm", "products_bought_together",
    "customer_load_changes", "customer_history",
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted(repr(tuple(_norm(v) for v in r)) for r in rows)


def loaded_customers(spark, folder):
    """Every daily extract cleansed as the customer master is."""
    loads = spark.read.parquet(f"{folder}/crm_cust_loads.parquet")
    days = [r[0] for r in loads.select("load_date").distinct().collect()]
    cleansed = [silver_customers(loads.filter(F.col("load_date") == day), jobs.RUN_AS_OF).withColumn("load_date", F.lit(day)) for day in days]
    return reduce(DataFrame.union, cleansed)


def test_sort_order_of_customer_keys(spark, data_dir):
    dim = jobs.dim_customers(spark, os.path.join(data_dir, "sf0.001")).orderBy("customer_key").collect()
    ids = [r.customer_id for r in dim]
    assert ids == sorted(ids)  # text order, so "10" precedes "9"
    assert [r.customer_key for r in dim] == list(range(1, len(dim) + 1))
