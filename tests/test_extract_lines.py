"""Parsing and quarantining landed order-line files, and finding re-delivered files."""

from __future__ import annotations

import datetime as dt

from kiln.plans import intake as I

LANDED = dt.datetime(2014, 7, 10, 3, 0, 0)
HEADER = "SLS_ORD_NUM,SLS_PRD_KEY,SLS_CUST_ID,SLS_ORDER_DT,SLS_SHIP_DT,SLS_DUE_DT,SLS_SALES,SLS_QUANTITY,SLS_PRICE\r"

# Invented file lines, including the malformed shapes a landing folder receives.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "SO1,AB-12,11007,20140701,20140705,20140712,20,2,10\r"),
    ("a.csv", 3, " SO2,ab_12 ,,20140601,,,,,\r"),
    ("a.csv", 4, "SO3,AB-12,1,2014x701,20140705,20140712,20,2,10\r"),
    ("a.csv", 5, "SO4;AB-12;1;20140701;20140705;20140712;20;2;10"),
    ("a.csv", 6, ""),
    ("a.csv", 7, "SO5,AB-12,1,20140701,20140705,20140712,20,2,10,extra"),
    ("a.csv", 8, '"SO6,AB-12,1,20140701,20140705,20140712,20,2,10"'),
    ("a.csv", 9, "SO7,AB-12,99999999999,20140701,20140705,20140712,3000000000,2,10"),
    ("a.csv", 10, "SO8,AB-12,-1,-20140701,20140705,20140712,+20,2,10"),
    ("a.csv", 11, "SO9,AB-12,1,20140701,20140705,20140712,20,2,10\r\r"),
    ("b.csv", 1, "﻿sls_ord_num,sls_prd_key"),
]


def _frame(spark, rows=LINES):
    return spark.createDataFrame(
        [(f, n, t, LANDED) for f, n, t in rows], "file_name STRING, line_no INT, line STRING, landed_at TIMESTAMP"
    )


def test_late_lines_use_the_utc_landing_day(spark):
    rows = [
        ("c.csv", 1, HEADER),
        ("c.csv", 2, "SO1,AB-12,1,20140702,,,,,"),
        ("c.csv", 3, "SO2,AB-12,1,20140703,,,,,"),
        ("c.csv", 4, "SO3,AB-12,1,20140231,,,,,"),
    ]
    late = {r.sls_ord_num: r.days_late for r in I.late_extract_rows(_frame(spark, rows)).collect()}
    assert late == {"SO1": 8}


def test_replayed_files_need_every_line_equal(spark):
    rows = []
    for name, landed_day, body in [
        ("x.csv", 1, ["h", "l1", "l2"]),
        ("x_resend.csv", 3, ["h", "l1", "l2"]),
        ("y.csv", 2, ["h", "l2", "l1"]),
        ("z.csv", 4, ["h", "l1", "l2"]),
        ("w.csv", 5, ["h", "l1"]),
    ]:
        for i, text in enumerate(body, start=1):
            rows.append((name, i, text, dt.datetime(2014, 7, landed_day)))
    df = spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING, landed_at TIMESTAMP")
    got = {r.file_name: r.copy_of for r in I.replayed_extract_files(df).collect()}
    assert got == {"x_resend.csv": "x.csv", "z.csv": "x.csv"}
