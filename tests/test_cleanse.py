"""Cleansing rules on small invented inputs, including the traps of the source system."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kiln.functions import cleanse as C
from kiln.functions import dates as D
from kiln.plans import silver as S

AS_OF = "2026-01-01 00:00:00"


def test_measure_repairs_read_raw_values(spark):
    # (sales, quantity, price) -> (repaired sales, repaired price)
    cases = [
        ((50, 2, 25), (50, 25)),
        ((None, 2, 25), (50, 25)),
        ((0, 2, 25), (50, 25)),
        ((40, 2, 25), (50, 25)),
        ((50, 2, -25), (50, 25)),
        ((50, 2, None), (50, 25)),
        ((7, 2, None), (7, 3)),
        ((50, 2, 0), (0, 25)),
        ((-50, 2, -25), (50, -25)),
        ((-7, 2, None), (None, -3)),
        ((50, 0, None), (50, None)),
        ((None, 2, None), (None, None)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s INT, q INT, p INT")
    out = df.select(
        C.repaired_amount("s", "q", "p").alias("s2"), C.repaired_price("s", "q", "p").alias("p2")
    ).collect()
    assert [(r.s2, r.p2) for r in out] == [c[1] for c in cases]


def test_integer_dates(spark):
    values = [20110105, None, 0, 2011015, 201101051, -2011010, 20110231, 20120229, 18991231]
    df = spark.createDataFrame([(v,) for v in values], "d INT")
    got = [r[0] for r in df.select(D.parse_int_date("d")).collect()]
    assert got == [dt.date(2011, 1, 5), None, None, None, None, None, None, dt.date(2012, 2, 29), dt.date(1899, 12, 31)]
    flags = [r[0] for r in df.select(D.is_impossible_int_date("d")).collect()]
    assert flags == [False, False, False, False, False, False, True, False, False]


def test_integer_dates_are_computed_without_text(spark):
    values = {20110430: dt.date(2011, 4, 30), 20110431: None, 20111301: None, 20110001: None, 20110100: None, 21000229: None, 20000229: dt.date(2000, 2, 29), 99991231: dt.date(9999, 12, 31), 2147483647: None}
    parsed = spark.createDataFrame([(v,) for v in values], "d INT").select("d", D.parse_int_date("d").alias("day"))
    assert {r.d: r.day for r in parsed.collect()} == values
    assert "yyyyMMdd" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_due_date_comes_from_ship_date_unless_corrected(spark):
    raw = spark.createDataFrame(
        [("SO1", "AB-1", 1, 20110101, 20110105, 20110110, 10, 1, 10)],
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, sls_ship_dt INT, "
        "sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT",
    )
    assert S.silver_sales(raw, AS_OF).first().sls_due_dt == dt.date(2011, 1, 5)
    assert S.silver_sales(raw, AS_OF, due_from="sls_due_dt").first().sls_due_dt == dt.date(2011, 1, 10)
    assert S.silver_sales(raw, AS_OF).first().sls_prd_key == "AB_1"


def test_latest_customer_row_wins_and_null_ids_drop(spark):
    raw = spark.createDataFrame(
        [
            (1, "K1", " Ann ", "Lee ", " s", "f ", dt.date(2020, 1, 1)),
            (1, "K1", "Ann", "Feb", "M", "M", dt.date(2020, 2, 1)),
            (1, "K1", "Ann", "Null", "M", "M", None),
            (None, "K9", "x", "y", "S", "M", dt.date(2021, 1, 1)),
            (2, "K2", "\tBo", "Z", "Single", "Female", None),
            (2, "K0", "Bo", "Z", "S", "F", None),
        ],
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, cst_marital_status STRING, "
        "cst_gndr STRING, cst_create_date DATE",
    )
    rows = {r.cst_id: r for r in S.silver_customers(raw, AS_OF).collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].cst_lastname == "Feb"
    # Both dates NULL: the smaller key wins.
    assert rows["2"].cst_key == "K0" and rows["2"].cst_gndr == "Female" and rows["2"].cst_marital_status == "Single"


def test_codes_decode_after_trim_and_upper(spark):
    df = spark.createDataFrame([(" s", "f ", "Female"), ("m", "", None)], "m STRING, g STRING, g2 STRING")
    out = df.select(
        C.decode("m", C.MARITAL_STATUS), C.decode("g", C.CRM_GENDER), C.decode("g2", C.CRM_GENDER)
    ).collect()
    assert [tuple(r) for r in out] == [("Single", "Female", "N/A"), ("Married", "N/A", "N/A")]


def test_product_key_split(spark):
    df = spark.createDataFrame([("AB-CD-XY-12-S",), ("AB-C",), (None,)], "k STRING")
    out = df.select(C.product_category_id("k"), C.product_number("k")).collect()
    assert [tuple(r) for r in out] == [("AB_CD", "XY_12_S"), ("AB_C", ""), (None, None)]


def test_version_ranges_by_raw_key(spark):
    raw = spark.createDataFrame(
        [
            (1, "AB-CD-X1", "n", 1, "M", dt.datetime(2019, 3, 1), None),
            (2, "AB-CD-X1", "n", 1, "M", dt.datetime(2020, 3, 1), None),
            (3, "EF-GH-X1", "n", 1, "R ", dt.datetime(2020, 3, 1), None),
            (4, "EF-GH-T2", "n", None, "x", dt.datetime(2021, 1, 1), None),
            (5, "ef-gh-t2 ", "n", 2, "s", dt.datetime(2021, 1, 1), None),
        ],
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ",
    )
    rows = {r.prd_id: r for r in S.silver_products(raw, AS_OF).collect()}
    assert rows["1"].prd_end_dt == dt.date(2020, 2, 29)
    assert rows["2"].prd_end_dt is None and rows["3"].prd_end_dt is None  # number X1 current twice
    assert rows["4"].prd_end_dt == dt.date(2020, 12, 31)  # tied start: ends before it starts
    assert rows["5"].prd_end_dt is None
    assert rows["4"].prd_cost == 0 and rows["4"].prd_line == "N/A" and rows["5"].prd_line == "Other Sales"


def test_prefix_birthdate_country(spark):
    df = spark.createDataFrame(
        [("NASK01", "2026-01-02", "DE"), ("nasK01", "2026-01-01", " us"), ("K01", "1920-01-01", "USA"),
         ("NASNASK01", None, None), ("X", None, ""), ("Y", None, "  "), ("Z", None, " France")],
        "cid STRING, b STRING, c STRING",
    ).withColumn("b", F.col("b").cast("date"))
    out = df.select(
        C.strip_prefix("cid", "NAS"), C.null_if_after("b", S.as_of_date(AS_OF)), C.standard_country("c")
    ).collect()
    assert [r[0] for r in out] == ["K01", "K01", "K01", "NASK01", "X", "Y", "Z"]
    assert [r[1] for r in out][:3] == [None, dt.date(2026, 1, 1), dt.date(1920, 1, 1)]
    assert [r[2] for r in out] == ["Germany", "United States", "United States", "N/A", "N/A", "N/A", "France"]


def test_gender_precedence(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None)], "a STRING, b STRING")
    assert [r[0] for r in df.select(C.prefer_source("a", "b")).collect()] == ["Male", "Female", "N/A"]


def test_ages_and_bands(spark):
    df = spark.createDataFrame(
        [("1990-01-01",), ("1990-01-02",), ("2000-02-29",), ("1926-06-30",)], "b STRING"
    ).withColumn("b", F.col("b").cast("date"))
    run_day = F.lit("2026-01-01").cast("date")
    out = df.select(D.whole_years_between("b", run_day).alias("age")).select("age", D.ten_year_band(F.col("age")))
    assert [tuple(r) for r in out.collect()] == [(36, 30), (35, 30), (25, 20), (99, 90)]


def test_cleansed_erp_rows(spark):
    """Prefixes go once and in any case, future birth dates go, codes and countries are spelled out."""
    day = dt.date(1980, 5, 17)
    demographics = [("NASCU1", day, " f"), ("nasCU2", dt.date(2026, 1, 2), "MALE"), ("NASNASCU3", dt.date(2026, 1, 1), "U"), (" NASCU4", None, None)]
    found = S.silver_demographics(spark.createDataFrame(demographics, "cid STRING, bdate DATE, gen STRING"), AS_OF).collect()
    assert [tuple(r)[:3] for r in found] == [("CU1", day, "Female"), ("CU2", None, "Male"), ("NASCU3", dt.date(2026, 1, 1), "N/A"), (" NASCU4", None, "N/A")]
    locations = [("CU-1", "DE"), ("C-U-2", " usa "), ("CU3", ""), ("CU4 ", None), (None, "France ")]
    found = S.silver_locations(spark.createDataFrame(locations, "cid STRING, cntry STRING")).collect()
    assert [tuple(r) for r in found] == [("CU1", "Germany"), ("CU2", "United States"), ("CU3", "N/A"), ("CU4 ", "N/A"), (None, "France")]
