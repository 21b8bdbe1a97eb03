"""Declared ledger rules and the balance check, on made-up ledger rows."""

from __future__ import annotations

from decimal import Decimal

from ledgerlake.operators.quality import ERROR, Rule
from ledgerlake.plans.contracts import LEDGER_MONTH
from ledgerlake.plans.ledger_rules import balance_check, load_with_rules
from ledgerlake.session import new_workspace


def ledger(spark, rows):
    amounts = [(p, "001", a, o, None, None, None, None, None if v is None else Decimal(v)) for p, a, o, v in rows]
    return spark.createDataFrame(amounts, LEDGER_MONTH.ddl)


def test_errors_stop_a_month_and_exclusions_drop_rows(spark):
    df = ledger(spark, [("2023-01-01", "1000001", "B1", 5), ("2023-01-01", "1000002", "B1", None),
                        ("2023-01-01", "9000001", "C2", -1), ("2023-02-01", "99", "B1", 5),
                        ("2023-03-01", "1000001", "B1", -5)])
    ws = new_workspace(spark, "rules")
    got = {(r["period"][:7], r["rule"]): (r["failed"], r["total"], r["rows_loaded"])
           for r in load_with_rules(df, ws).collect()}
    assert len(got) == 12
    assert got["2023-01", "amount_present"] == (1, 3, 2) and got["2023-01", "overdue_not_negative"] == (1, 3, 2)
    assert got["2023-02", "account_length"] == (1, 1, 0) and got["2023-03", "positive_total"] == (1, 1, 0)
    assert sorted(r["account_id"] for r in spark.read.parquet(f"{ws}/ledger_month").collect()) == ["1000001", "9000001"]
    own = load_with_rules(df, new_workspace(spark, "rules"), [Rule("small", "amount < 5", ERROR)], []).collect()
    assert {(r["period"][:7], r["failed"], r["rows_loaded"]) for r in own} == {
        ("2023-01", 2, 0), ("2023-02", 1, 0), ("2023-03", 0, 1)}


def test_balance(spark):
    df = ledger(spark, [("2023-01-01", "1000000", "B1", 9), ("2023-01-01", "1000001", "B1", 9),
                        ("2023-01-01", "2000000", "B1", 6), ("2023-01-01", "3000000", "B1", 3),
                        ("2023-01-01", "1000001", "C1", 7), ("2023-02-01", "2000001", "B1", None)])
    plain = {r["period"]: (r["difference"], r["balanced"]) for r in balance_check(df).collect()}
    assert plain == {"2023-01-01": (9, False), "2023-02-01": (0, True)}
    assert balance_check(df, has_totals=True).where("balanced").count() == 2
