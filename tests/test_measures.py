"""Classification patches, two-period amounts, the measures and the period grid."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import windows
from ledgerlake.plans.masters import ACCOUNT, BUSINESS_LINE, PRODUCT

D = Decimal


def ledger(spark, rows):
    return spark.createDataFrame(rows, "period string, institution_id string, account_id string, amount decimal(26,2)")


def test_period_spine_gap_and_disappearing_account(spark):
    led = ledger(spark, [("2023-01-01", "001", "A", D("5")), ("2023-03-01", "001", "A", D("7")),
                         ("2023-01-01", "001", "B", D("2")), ("2023-04-01", "001", "Z", D("1"))])
    spine = windows.period_spine(led)
    got = {(r["account_id"], r["period"]): (r["prev_period"], r["amount_cur"], r["amount_prev"]) for r in spine.collect()}
    assert got[("A", "2023-02-01")] == ("2023-01-01", D("0.00"), D("5.00"))
    assert got[("A", "2023-04-01")] == ("2023-03-01", D("0.00"), D("7.00"))
    assert got[("B", "2023-02-01")] == ("2023-01-01", D("0.00"), D("2.00"))
    assert len([k for k in got if k[0] == "B"]) == 4
    moves = {(r["account_id"], r["period"]): r["movement"] for r in windows.delta_stock(spine).collect()}
    assert moves[("B", "2023-02-01")] == D("-2.00")
    ytd = spine.where(F.col("account_id") == "A")
    monthly = {r["period"]: r["monthly"] for r in windows.deaccumulate_ytd(ytd).collect()}
    assert monthly["2023-01-01"] == D("5.00") and monthly["2023-03-01"] == D("7.00")


def chart(month, accounts):
    y, m = month[:4], month[4:]
    return [f"{y}\t{m}\t{a}\t{name}" for a, name in accounts]
