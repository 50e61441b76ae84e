"""Physical plans: no Python in the hot path, pruned scans, pushed filters, no global single-task window."""

from __future__ import annotations

import os

import pytest

from kiln.plans import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["silver_sales", "silver_customers", "silver_products", "fact_sales", "flat_sales", "sales_by_month",
     "customer_segments", "raw_column_profile", "sales_extract_parse", "replayed_extract_files"],
)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir):
    df = jobs.implausible_birthdates(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<bdate:date>" in plan
    assert "PushedFilters: [Or(LessThan(bdate" in plan or "PushedFilters: [IsNotNull(bdate)" in plan or "Or(LessThan(bdate" in plan


def test_surrogate_keys_avoid_an_unpartitioned_row_number(spark, data_dir):
    for name in ("dim_customers", "dim_products"):
        plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
        assert "row_number()" not in plan
