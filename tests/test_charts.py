"""Charts of accounts: excluded rows, strict loads, snapshots, the monthly close and its measures."""

from __future__ import annotations
from ledgerlake.plans.close import monthly_close
from ledgerlake.plans.contracts import ACCOUNT as ACCOUNT_TABLE
from ledgerlake.plans.masters import ACCOUNT, INSTITUTION, MasterReplay
from ledgerlake.plans.snapshots import SnapshotLoad
from ledgerlake.session import new_workspace
from tests.builders import make_landing
from tests.test_loads import month_files

# Made-up chart lines: one good account, one with two names, one listed twice, a short code, a short name.
JANUARY = ["2023\t1\t1000001\tCUENTA UNO", "2023\t1\t1000002\tCUENTA DOS", "2023\t1\t1000002\tOTRO NOMBRE",
           "2023\t1\t1000003\tCUENTA TRES", "2023\t1\t1000003\tCUENTA TRES", "2023\t1\t99\tCUENTA CORTA",
           "2023\t1\t1000004\tABC"]
FEBRUARY = ["2023\t2\t1000001\tCUENTA UNO BIS", "2023\t2\t1000005\tCUENTA CINCO"]


def charts(spark):
    return make_landing(spark, [(1, "statements/202301/CHART-ACCOUNTS.TXT", 1, JANUARY),
                                (2, "statements/202302/CHART-ACCOUNTS.TXT", 2, FEBRUARY)])


def test_bad_rows_stay_out_and_the_month_goes_on(spark):
    rep = MasterReplay(charts(spark), ACCOUNT)
    got = {r["account_id"]: (r["name"], r["name_old"]) for r in rep.final().collect()}
    assert got == {"1000001": ("CUENTA UNO BIS", "CUENTA UNO"), "1000005": ("CUENTA CINCO", None)}
    out = sorted((r["account_id"], r["rule"]) for r in rep.excluded().collect())
    assert out == [("1000002", "account_id_unique"), ("1000002", "account_id_unique"),
                   ("1000003", "account_id_unique"), ("1000003", "account_id_unique"),
                   ("1000004", "name_min"), ("99", "account_id_min")]


def test_strict_load_and_line_bounds_fail_the_month(spark):
    assert MasterReplay(charts(spark), ACCOUNT.strict()).ok_months == []
    assert MasterReplay(charts(spark), ACCOUNT.with_bounds(None, 6)).ok_months == []
    assert MasterReplay(charts(spark), ACCOUNT.with_bounds(1, None)).ok_months == ["2023-01-01", "2023-02-01"]


def test_snapshot_fails_only_the_month_with_accounts_unknown_to_the_master(spark):
    """Account 1000003 stands on two equal lines: the snapshot keeps one, the master none."""
    land = charts(spark)
    job = SnapshotLoad(land, "account")
    assert {r["period"]: r["failed_checks"] for r in job.status_rows} == {
        "2023-01-01": ["foreign_key"], "2023-02-01": []}
    assert sorted(r["account_id"] for r in job.snapshot().collect()) == ["1000001", "1000005"]


def test_monthly_close_publishes_whole_accounts_and_backs_up_the_earlier_master(spark):
    accounts = ["1000001", "4000001", "8000001", "9000001"]
    land = make_landing(spark, month_files("202301", ["001"], 100, accounts[:3])
                        + month_files("202302", ["001"], 200, accounts))
    ws = new_workspace(spark, "close")
    few = {f: (1, 10) for f in ("b1", "r1", "c1", "c2")}
    out = monthly_close(land, "2023-02-01", ws, institutions=INSTITUTION.with_bounds(1, None), file_bounds=few)
    assert [tuple(r) for r in out.collect()] == [
        ("load_institutions", True, 1), ("load_institutions_month", True, 1), ("load_accounts", True, 4),
        ("load_accounts_month", True, 4), ("load_ledger", True, 4)]
    assert spark.read.parquet(f"{ws}/account").columns == ACCOUNT_TABLE.names
    assert sorted(r["account_id"] for r in spark.read.parquet(f"{ws}/backup/account").collect()) == accounts[:3]
    stopped = monthly_close(land, "2023-02-01", new_workspace(spark, "close"), file_bounds=few)
    assert [r["ok"] for r in stopped.collect()] == [False, None, None, None, None]
