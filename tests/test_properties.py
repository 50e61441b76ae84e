"""Properties over generated inputs: one open version per key, dense keys, no lost or invented sales."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiln.operators.keys import assign_keys
from kiln.plans import gold as G
from kiln.plans import silver as S

AS_OF = "2026-01-01 00:00:00"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["AB-CD-X1", "ab-cd-x1 ", "EF-GH-X1", "EF-GH-Y2", None])
# With a NULL start the previous version's end is NULL too, so the property needs known starts.
starts = st.datetimes(min_value=dt.datetime(2010, 1, 1), max_value=dt.datetime(2012, 1, 1))
versions = st.lists(st.tuples(st.integers(0, 50), keys, starts), min_size=1, max_size=25)


@SETTINGS
@given(versions)
def test_each_raw_key_has_one_open_version(spark, rows):
    raw = spark.createDataFrame(
        [(i, k, "n", 1, "M", s, None) for i, k, s in rows],
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ",
    )
    out = S.silver_products(raw, AS_OF).withColumn("_k", F.upper(F.rtrim(F.concat_ws("|", F.col("cat_id"), F.col("prd_key")))))
    per_key = {}
    for r in out.collect():
        per_key.setdefault(r._k, []).append(r.prd_end_dt is None)
    assert all(flags.count(True) == 1 for flags in per_key.values())
    assert out.count() == len(rows)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab9_ ", max_size=3)), min_size=1, max_size=60),
       st.integers(1, 9))
def test_keys_are_dense_under_any_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v STRING").repartition(parts)
    keyed = assign_keys(df, [F.col("v").asc_nulls_first()], "k", partitions=parts).collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(values) + 1))
    ordered = [r.v for r in sorted(keyed, key=lambda r: r.k)]
    assert ordered == sorted(values, key=lambda v: (v is not None, v.encode() if v is not None else b""))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "3", "9", None]), st.sampled_from(["P1", "P2", "ZZ", None])),
                min_size=1, max_size=40))
def test_fact_keeps_every_sale_when_dimension_keys_are_unique(spark, sales):
    customers = spark.createDataFrame(
        [("1", "C1", "a", "b", "Single", "Male", None)] + [("2", "C2", "a", "b", "Single", "Female", None)],
        "cst_id STRING, cst_key STRING, cst_firstname STRING, cst_lastname STRING, cst_marital_status STRING, "
        "cst_gndr STRING, cst_create_date DATE",
    )
    empty_demo = spark.createDataFrame([], "cid STRING, bdate DATE, gen STRING")
    empty_loc = spark.createDataFrame([], "cid STRING, cntry STRING")
    products = spark.createDataFrame(
        [("1", "C1_S1", "P1", "n", 1, "Road", dt.date(2010, 1, 1), None), ("2", "C1_S1", "P2", "n", 1, "Road", dt.date(2010, 1, 1), None)],
        "prd_id STRING, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE",
    )
    cats = spark.createDataFrame([("C1_S1", "Bikes", "Road", "Yes")], "id STRING, cat STRING, subcat STRING, maintenance STRING")
    lines = spark.createDataFrame(
        [(f"SO{i}", p, c, None, None, None, 1, 1, 1) for i, (c, p) in enumerate(sales)],
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id STRING, sls_order_dt DATE, sls_ship_dt DATE, "
        "sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT",
    )
    dc = G.dim_customers(customers, empty_demo, empty_loc)
    dp = G.dim_products(products, cats)
    fact = G.fact_sales(lines, dc, dp).collect()
    assert len(fact) == len(sales)
    matched_c = sum(1 for c, _ in sales if c in ("1", "2"))
    matched_p = sum(1 for _, p in sales if p in ("P1", "P2"))
    assert sum(r.customer_key is not None for r in fact) == matched_c
    assert sum(r.product_key is not None for r in fact) == matched_p
