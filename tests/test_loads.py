"""Sinks, the all-or-nothing ledger load, quality reports and streaming ingest."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.quality import Rule, WARNING, WARNING_EXCLUDE, ERROR, split_by_severity, tolerance_fired
from ledgerlake.plans.contracts import LEDGER_MONTH
from ledgerlake.plans.ledger import LedgerLoad
from ledgerlake.plans.snapshots import SnapshotLoad
from ledgerlake.plans.masters import ACCOUNT, INSTITUTION, MasterReplay
from ledgerlake.session import new_workspace
from ledgerlake.sinks.parquet import EmptyBatchError, read_table, replace_partitions
from ledgerlake.sources.statements import union_statements
from ledgerlake.streaming.ingest import LedgerIngest
from tests.builders import make_landing, money


def test_replace_partitions_keeps_siblings_and_refuses_empty(spark):
    path = f"{new_workspace(spark, 'test')}/ledger"
    rows = [("2023-01-01", "001", "1000001", "B1", *[Decimal("1.00")] * 5),
            ("2023-01-01", "002", "1000001", "B1", *[Decimal("2.00")] * 5),
            ("2023-02-01", "001", "1000001", "B1", *[Decimal("3.00")] * 5)]
    replace_partitions(spark.createDataFrame(rows, LEDGER_MONTH.ddl), path, ["period", "institution_id"])
    again = [("2023-01-01", "001", "1000009", "B1", *[Decimal("9.00")] * 5)]
    replace_partitions(spark.createDataFrame(again, LEDGER_MONTH.ddl), path, ["period", "institution_id"])
    got = sorted((r["period"], r["institution_id"], r["account_id"]) for r in
                 read_table(spark, path, LEDGER_MONTH.schema).collect())
    assert got == [("2023-01-01", "001", "1000009"), ("2023-01-01", "002", "1000001"),
                   ("2023-02-01", "001", "1000001")]
    with pytest.raises(EmptyBatchError):
        replace_partitions(spark.createDataFrame([], LEDGER_MONTH.ddl), path, ["period", "institution_id"])
    only = read_table(spark, path, LEDGER_MONTH.schema, periods=["2023-02-01"])
    assert [r["institution_id"] for r in only.collect()] == ["001"]


def test_severity_routing_and_tolerance(spark):
    df = spark.createDataFrame([(1, True, True), (2, False, True), (3, True, False), (4, None, True)],
                               "id int, a boolean, b boolean")
    rules = [Rule("a", "a", WARNING_EXCLUDE), Rule("b", "b", ERROR), Rule("w", "id < 4", WARNING)]
    got = {r["id"]: (r["failed_rules"], r["status"], r["has_error"]) for r in split_by_severity(df, rules).collect()}
    assert got == {1: ([], "accepted", False), 2: (["a"], "quarantined", False),
                   3: (["b"], "accepted", True), 4: (["a", "w"], "quarantined", False)}
    t = spark.createDataFrame([(10, 2000), (11, 2000), (5, 400)], "failed long, total long")
    fired = [r[0] for r in t.select(tolerance_fired(F.col("failed"), F.col("total"), 10, 0.01)).collect()]
    assert fired == [False, True, True]


def month_files(month, institutions, did0, chart_accounts):
    """A month of made-up files: roster, chart and four statements per institution."""
    y, m = month[:4], month[4:]
    files = [(did0, f"statements/{month}/instructions/ROSTER.TXT", did0,
              ["REGISTRO"] + [f"{i}\tBANCO NUMERO {i}" for i in institutions]),
             (did0 + 1, f"statements/{month}/CHART-ACCOUNTS.TXT", did0,
              [f"{y}\t{m}\t{a}\tCUENTA {a}" for a in chart_accounts])]
    did = did0 + 2
    for i in institutions:
        for fam, acc in (("b1", "1000001"), ("r1", "4000001"), ("c1", "8000001"), ("c2", "9000001")):
            body = ([f"{acc}\t{money(5)}\t{money(1)}\t{money(0)}\t{money(0)}"] if fam in ("b1", "r1")
                    else [f"{acc}\t{money(3)}\t"])
            files.append((did, f"statements/{month}/{fam}{month}{i}.txt", did0, [f"{i}\tBANCO NUMERO {i}"] + body))
            did += 1
    return files


def test_ledger_load_all_or_nothing(spark):
    accounts = ["1000001", "4000001", "8000001", "9000001"]
    files = month_files("202301", ["001", "007"], 100, accounts) + month_files("202302", ["001", "007"], 200, accounts)
    files = [f for f in files if f[1] != "statements/202302/c2202302007.txt"]   # one file missing in February
    land = make_landing(spark, files)
    months = ["2023-01-01", "2023-02-01"]
    inst = MasterReplay(land, INSTITUTION.with_bounds(1, 100), months)
    acc = MasterReplay(land, ACCOUNT.with_bounds(1, 1000), months)
    job = LedgerLoad(land, months, file_bounds={"b1": (1, 10), "r1": (1, 10), "c1": (1, 10), "c2": (1, 10)},
                     institutions_month=SnapshotLoad(land, "institution", months, inst),
                     accounts_month=SnapshotLoad(land, "account", months, acc))
    status = {r["period"]: r["failed_checks"] for r in job.status_rows}
    assert status == {"2023-01-01": [], "2023-02-01": ["files_missing"]}
    rows = job.ledger(job.months_before_failure()).collect()
    assert len(rows) == 8 and {r["institution_id"] for r in rows} == {"001", "007"}
    b1 = [r for r in rows if r["origin"] == "B1"][0]
    assert b1["amount"] == Decimal("6000000.00")


def test_stream_ingest_replaces_redelivered_paths_and_resumes(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    files = month_files("202301", ["001"], 10, ["1000001"])
    land = make_landing(spark, files + [(99, "statements/202301/b1202301001.txt", 30,
                                         ["001\tBANCO NUMERO 001", f"1000002\t{money(9)}\t{money(0)}\t{money(0)}\t{money(0)}"])])
    land.file_delivery.write.parquet(str(folder / "file_delivery.parquet"))
    land.statement_line.write.parquet(str(folder / "statement_line.parquet"))
    ws = new_workspace(spark, f"stream-{uuid.uuid4().hex[:6]}")
    job = LedgerIngest(spark, str(folder / "file_delivery.parquet"), str(folder / "statement_line.parquet"), ws,
                       max_files_per_trigger=1)
    job.run().awaitTermination()
    first = sorted((r["delivery_id"], r["account_id"]) for r in job.ledger().collect())
    again = LedgerIngest(spark, str(folder / "file_delivery.parquet"), str(folder / "statement_line.parquet"), ws)
    again.run().awaitTermination()
    second = sorted((r["delivery_id"], r["account_id"]) for r in again.ledger().collect())
    want = sorted((r["delivery_id"], r["account_id"]) for r in union_statements(land).collect())
    assert first == second == want
    assert (99, "1000002") in first
    assert 12 not in {d for d, _ in first}   # the first b1 delivery was replaced by delivery 99


def test_delivery_monitor_resumes_without_double_counting(spark, tmp_path):
    from ledgerlake.streaming.ingest import DeliveryMonitor
    folder = tmp_path / "landing"
    folder.mkdir()
    land = make_landing(spark, month_files("202301", ["001", "007"], 10, ["1000001"])
                        + [(90, "statements/202301/b1202301001.txt", 40, ["001\tBANCO NUMERO 001"])])
    land.file_delivery.write.parquet(str(folder / "file_delivery.parquet"))
    ws = new_workspace(spark, f"monitor-{uuid.uuid4().hex[:6]}")
    DeliveryMonitor(spark, str(folder / "file_delivery.parquet"), ws).run().awaitTermination()
    again = DeliveryMonitor(spark, str(folder / "file_delivery.parquet"), ws)
    again.run().awaitTermination()
    counts = {r["family"]: r["count"] for r in again.paths().groupBy("family").count().collect()}
    assert counts == {"b1": 2, "r1": 2, "c1": 2, "c2": 2}


def test_register_table_points_an_existing_table_at_the_new_folder(spark):
    from ledgerlake.sinks.parquet import register_table, write_table
    ws = new_workspace(spark, "named")
    first, second = f"{ws}/v1", f"{ws}/v2"
    write_table(spark.createDataFrame([("001", "BANCO UNO")], "institution_id string, name string"), first, num_files=1)
    write_table(spark.createDataFrame([("007", "BANCO SIETE")], "institution_id string, name string"), second, num_files=1)
    name = f"inst_{uuid.uuid4().hex[:6]}"
    register_table(spark, name, first)
    register_table(spark, name, second)
    assert [tuple(r) for r in spark.table(name).collect()] == [("007", "BANCO SIETE")]
    assert [tuple(r) for r in spark.read.parquet(first).collect()] == [("001", "BANCO UNO")]


def test_backfill_stops_at_first_failure_and_restart_equals_one_run(spark):
    from ledgerlake.plans.ledger import backfill, written_months
    accounts = ["1000001", "4000001", "8000001", "9000001"]
    files = (month_files("202301", ["001", "007"], 100, accounts) + month_files("202302", ["001", "007"], 200, accounts)
             + month_files("202303", ["001"], 300, accounts) + month_files("202304", ["001", "007"], 400, accounts))
    files = [f for f in files if f[1] != "statements/202303/r1202303001.txt"]   # March lacks a file: it fails
    land = make_landing(spark, files)
    months = ["2023-01-01", "2023-02-01", "2023-03-01", "2023-04-01"]
    bounds = {"b1": (1, 10), "r1": (1, 10), "c1": (1, 10), "c2": (1, 10)}

    def kw():
        inst = MasterReplay(land, INSTITUTION.with_bounds(1, 100), months)
        acc = MasterReplay(land, ACCOUNT.with_bounds(1, 1000), months)
        return {"file_bounds": bounds, "institutions_month": SnapshotLoad(land, "institution", months, inst),
                "accounts_month": SnapshotLoad(land, "account", months, acc)}

    ws = new_workspace(spark, "backfill")
    whole, interrupted = f"{ws}/whole", f"{ws}/interrupted"
    job, written = backfill(land, "2023-01-01", 4, table_path=whole, **kw())
    assert job.first_failure == "2023-03-01" and written == ["2023-01-01", "2023-02-01"]
    backfill(land, "2023-01-01", 4, table_path=interrupted, stop_after="2023-01-01", **kw())
    assert written_months(spark, interrupted) == ["2023-01-01"]
    backfill(land, "2023-01-01", 4, table_path=interrupted, **kw())
    a = sorted(tuple(r) for r in read_table(spark, whole, LEDGER_MONTH.schema).collect())
    b = sorted(tuple(r) for r in read_table(spark, interrupted, LEDGER_MONTH.schema).collect())
    assert a == b and len(a) == 16
    assert len({(r[0], r[1], r[2]) for r in b}) == len(b)   # no key written twice
    assert read_table(spark, whole, LEDGER_MONTH.schema).columns == LEDGER_MONTH.names


def test_lines_of_a_file_are_counted_without_its_keys(spark, monkeypatch):
    land = make_landing(spark, month_files("202301", ["001"], 100, ["1000001", "4000001", "8000001", "9000001"]))
    by_key = LedgerLoad.key_file_counts
    monkeypatch.setattr(LedgerLoad, "key_file_counts", lambda self: by_key(self).where(F.lit(False)))
    (month,) = LedgerLoad(land, ["2023-01-01"]).status_rows
    assert "row_count" not in month["failed_checks"]
