"""Quality reports on small landing zones built by the tests (all names are made up)."""

from __future__ import annotations

from ledgerlake.plans import reports
from tests.builders import b1_line, make_landing, money


def landing_with_dirty_ledger(spark):
    return make_landing(spark, [
        (1, "statements/202301/instructions/ROSTER.TXT", 1, ["REGISTRO", "001\tBANCO UNO", "002\tBANCO DOS"]),
        (2, "statements/202301/CHART-ACCOUNTS.TXT", 1, ["2023\t01\t1000001\tCAJA", "2023\t01\t1000002\tBANCOS"]),
        (3, "statements/202301/b1202301001.txt", 1,
         ["001\tBANCO UNO",
          f"1000001\t{money(1)}\t{money(1)}\t{money(1)}\t{money(1)}",
          f"1000001\t{money(1)}\t{money(1)}\t{money(1)}\t{money(1)}",            # repeated key
          f"10000X9\t{money(1)}\t#N/A\t{money(1)}\t{money(1)}"]),                # bad code, bad amount, not on chart
        (4, "statements/202301/b1202301009.txt", 1, ["09\tBANCO NUEVE", f"1000002\t{money(1)}\t{money(1)}\t{money(1)}\t{money(1)}"]),
    ])


def test_error_details_one_row_per_failed_rule(spark):
    land = landing_with_dirty_ledger(spark)
    got = sorted((r["delivery_id"], r["line_no"], r["rule"]) for r in reports.error_detail_rows(land).collect())
    assert got == [(3, 20, "primary_key"), (3, 30, "primary_key"),
                   (3, 40, "foreign_key:account_month"), (3, 40, "not_null:amount"),
                   (3, 40, "not_null:amount_indexed"), (3, 40, "regex:account_id"),
                   (4, 20, "foreign_key:institution_month")]


def test_header_key_primary_key_and_missing_files(spark):
    land = landing_with_dirty_ledger(spark)
    hk = [(r["file_path"], r["header_code"]) for r in reports.dq_header_key(land).collect()]
    assert hk == [("statements/202301/b1202301009.txt", "09")]
    pk = [(r["account_id"], r["rows"]) for r in reports.dq_primary_key(land).collect()]
    assert pk == [("1000001", 2)]
    missing = sorted((r["institution_id"], r["family"], r["status"]) for r in
                     reports.missing_statement_files(land).collect())
    assert ("002", "b1", "missing") in missing and ("009", "b1", "unlisted") in missing
    assert ("001", "r1", "missing") in missing and ("001", "b1", "missing") not in missing


def test_tolerance_rows_also_when_nothing_fails(spark):
    land = landing_with_dirty_ledger(spark)
    got = {r["rule"]: (r["failed"], r["total"], r["fired"]) for r in reports.dq_tolerance(land, 0, 0.5).collect()}
    assert got == {"institution_month": (1, 4, True), "account_month": (1, 4, True)}
    got = {r["rule"]: r["fired"] for r in reports.dq_tolerance(land, 10, 0.5).collect()}
    assert got == {"institution_month": False, "account_month": False}


def test_delivery_window_bounds_are_inclusive(spark):
    import datetime as dt
    land = make_landing(spark, [
        (1, "statements/202301/b1202301001.txt", dt.datetime(2023, 2, 1, 0, 0, 0), ["001\tX"]),      # on the start
        (2, "statements/202301/r1202301001.txt", dt.datetime(2023, 3, 3, 0, 0, 0), ["001\tX"]),      # on the end
        (3, "statements/202301/c1202301001.txt", dt.datetime(2023, 1, 31, 23, 59, 59), ["001\tX"]),  # early
        (4, "statements/202301/c2202301001.txt", dt.datetime(2023, 3, 3, 0, 0, 1), ["001\tX"]),      # late
        (5, "catalog/ACCOUNT_CLASS_001.txt", dt.datetime(2020, 1, 1), ["1;2;3;4"]),                  # no month
    ])
    got = {r["delivery_id"]: r["early"] for r in reports.dq_datetime_range(land).collect()}
    assert got == {3: True, 4: False}


def test_late_and_resent_files(spark):
    import datetime as dt
    land = make_landing(spark, [
        (1, "statements/202301/b1202301001.txt", dt.datetime(2023, 2, 21, 0, 0, 0), ["001\tX"]),
        (2, "statements/202301/b1202301002.txt", dt.datetime(2023, 2, 21, 0, 0, 1), ["002\tX"]),
        (3, "statements/202301/b1202301002.txt", dt.datetime(2023, 2, 25), ["002\tX"]),
    ])
    row = reports.late_deliveries(land).collect()[0]
    assert (row["files"], row["on_time"], row["late"], row["resent"]) == (2, 1, 1, 1)


def test_a_month_without_ledger_rows_has_its_rule_rows(spark):
    land = make_landing(spark, [
        (1, "statements/202301/b1202301001.txt", 1, ["001\tBank", b1_line("1000000", *[money(1)] * 4)]),
        (2, "statements/202301/instructions/ROSTER.TXT", 1, ["001\tBank"]),
        (3, "statements/202301/CHART-ACCOUNTS.TXT", 1, ["2023\t1\t2000000\tOther"]),
        (4, "statements/202303/CHART-ACCOUNTS.TXT", 60, ["2023\t3\t2000000\tOther"])])
    got = {(r.period, r.rule): (r.failed, r.total, r.fired) for r in reports.dq_tolerance(land).collect()}
    assert got == {("2023-01-01", "institution_month"): (0, 1, False), ("2023-01-01", "account_month"): (1, 1, True),
                   **{(p, rule): (0, 0, False) for p in ("2023-02-01", "2023-03-01") for rule in ("institution_month", "account_month")}}
    results = {(r.period, r.rule): (r.failed, r.total, r.is_error) for r in reports.dq_results(land).collect()}
    assert len(results) == 3 * len(reports.RULE_META)
    assert results["2023-01-01", "foreign_key:account_month"] == (1, 1, True)
    assert results["2023-01-01", "primary_key"] == (0, 1, False) and results["2023-01-01", "header_key"] == (0, 1, False)
    assert results["2023-01-01", "row_count"] == (4, 4, True), "one file is too short and three are missing"
    assert {v for (p, _), v in results.items() if p != "2023-01-01"} == {(0, 0, False)}
