"""Staged table replacement, repeatable loads, strict dates and restartable refreshes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from kiln.sources.raw import read_raw
from kiln.sources.schemas import RAW_TABLES
from kiln.sources.storage import TableStore

AS_OF = "2026-01-01 00:00:00"


def _store(spark, scratch, name):
    return TableStore(spark, os.path.join(scratch, name), namespace_prefix=f"t{abs(hash(scratch)) % 10**8}_{name}_")


def test_failed_replace_keeps_previous_version(spark, scratch):
    store = _store(spark, scratch, "fail")
    store.replace("silver", "t", spark.range(5))
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.replace("silver", "t", broken)
    assert store.read("silver", "t").count() == 5
    assert store.replace("silver", "t", spark.range(7)).row_count == 7
    assert store.read("silver", "t").count() == 7


def _csv_files(spark, data_dir, out):
    files = {}
    for t in RAW_TABLES:
        path = os.path.join(out, t)
        (
            read_raw(spark, os.path.join(data_dir, "sf0.001"), t)
            .write.option("header", "true")
            .option("quote", "")
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path)
        )
        files[t] = path
    return files


def test_define_tables_is_repeatable(spark, scratch):
    from kiln.sources.schemas import GOLD, SILVER

    store = _store(spark, scratch, "define")
    assert sorted(store.define_tables("silver", SILVER)) == sorted(SILVER)
    assert store.define_tables("silver", SILVER) == []
    assert store.define_tables("gold", GOLD) == list(GOLD)
    assert store.read("gold", "fact_sales").columns[:3] == ["order_number", "customer_key", "product_key"]
    assert store.read("silver", "crm_cust_info").count() == 0
