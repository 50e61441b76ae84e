"""Customer history, saved key maps, recorded loads and repurchase chances on small invented rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kiln.plans import customer_history as H
from kiln.sources.schemas import CUSTOMER_LOADS

AS_OF = "2026-01-01 00:00:00"
D1, D2, D4 = dt.date(2014, 12, 1), dt.date(2014, 12, 2), dt.date(2014, 12, 4)


def _loads(spark):
    row = lambda day, i, name: (day, i, f"CU{i}", name, "Lee", "S", "F", D1)
    rows = [row(D1, 1, "Ann"), row(D1, 2, "Bo"), row(D2, 1, " Ann "), row(D4, 1, "Anna"), row(D4, 2, "Bo"), row(D4, None, "Test")]
    return spark.createDataFrame(rows, CUSTOMER_LOADS)


def test_history_load_by_load(spark, scratch):
    """A day without a load interrupts nothing; who returns starts anew; a load applied again changes nothing."""
    loads = _loads(spark)
    expected = [
        ("1", "Ann", D1, dt.date(2014, 12, 3), False), ("1", "Anna", D4, None, True),
        ("2", "Bo", D1, D1, False), ("2", "Bo", D4, None, True),
    ]
    root = os.path.join(scratch, "history")
    H.extend_history(spark, root, loads.filter(F.col("load_date") < D4), AS_OF)
    for _ in range(2):
        found = H.extend_history(spark, root, loads, AS_OF).select("cst_id", "cst_firstname", "valid_from", "valid_to", "is_current")
        assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == expected
    assert H.extend_history(spark, os.path.join(scratch, "none"), loads.limit(0), AS_OF).collect() == []


def test_load_changes(spark):
    found = {tuple(r) for r in H.load_changes(_loads(spark), AS_OF).collect()}
    assert found == {(D1, 2, 2, 0, 0, 0), (D2, 1, 0, 0, 1, 1), (D4, 2, 1, 1, 0, 0)}
