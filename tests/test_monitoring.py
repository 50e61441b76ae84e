"""Near keys, load volumes, column rules, margin summaries and running totals, on small invented rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from functools import cache

import pytest

from kiln.operators.near_text import within_two_edits
from kiln.plans.key_proposals import erp_key_proposals
from kiln.plans.load_volumes import volume_alerts


def edits(a: str, b: str) -> int:
    @cache
    def cost(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        return min(cost(i - 1, j) + 1, cost(i, j - 1) + 1, cost(i - 1, j - 1) + (a[i - 1] != b[j - 1]))

    return cost(len(a), len(b))


def test_all_near_texts_are_found(spark):
    """Short texts over two letters, and long ones changed anywhere."""
    rng = random.Random(5)
    short = ["".join(rng.choices("ab", k=rng.randrange(6))) for _ in range(60)]
    base = "".join(rng.choices("abc", k=40))
    changed = []
    for _ in range(60):
        text = list(base)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "x", "yz"])
        changed.append("".join(text))
    left, right = {*short[:30], *changed[:30]}, {*short[30:], *changed[30:]}
    frames = [spark.createDataFrame([(t,) for t in [*side, None]], f"{name} STRING") for side, name in ((left, "l"), (right, "r"))]
    found = {(r.l, r.r, r.edits) for r in within_two_edits(*frames, "l", "r").collect()}
    assert found == {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2}


def test_neighbourhoods_are_not_broadcast(spark):
    """They are many times larger than the texts that they are made from."""
    texts = spark.createDataFrame([("ab",), ("abc",)], "l STRING")
    assert "BroadcastExchange" not in within_two_edits(texts, texts.toDF("r"), "l", "r")._jdf.queryExecution().executedPlan().toString()


def test_proposals_for_stray_keys(spark):
    customers = spark.createDataFrame([("CU100",), ("CU200",), ("cu9 ",), (None,)], "cst_key STRING")
    keys = lambda *k: spark.createDataFrame([(x,) for x in k], "cid STRING")
    found = erp_key_proposals(customers, keys("CU10O", "cu10o ", "CU100", None), keys("CU300", "FAR AWAY")).collect()
    assert sorted(map(tuple, found)) == [
        ("demographics", "CU10O", 2, 1, 1, "CU100"), ("locations", "CU300", 1, 1, 2, None), ("locations", "FAR AWAY", 1, None, 0, None),
    ]


def test_half_empty_load_is_unusual(spark):
    """A store sends 100 lines on weekdays and 20 at weekends, give or take; one Wednesday brings half."""
    rows, start = [], dt.datetime(2014, 1, 6, 3)
    odd = 100
    for n in range(120):
        lines = (20 if n % 7 > 4 else 100) + n % 3
        name = f"sales_st{7}_{n}.csv"
        rows += [(name, i, start + dt.timedelta(days=n)) for i in range(1, (lines // 2 if n == odd - odd % 7 + 2 else lines) + 2)]
    found = volume_alerts(spark.createDataFrame(rows, "file_name STRING, line_no INT, landed_at TIMESTAMP"))
    assert [(r.store, r.day) for r in found.filter("unusual").collect()] == [("7", (start + dt.timedelta(days=100)).date())]
    assert found.count() == 120 and found.filter("spread is null").count() == 7 + 28
