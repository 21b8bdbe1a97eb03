"""The system's statement, breaks with an account's history and the register of deliveries, against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import refresh_jobs
from ledgerlake.jobs.common import landing
from ledgerlake.plans.register import DeliveryRegister
from ledgerlake.plans.system import ledger_anomalies, system_statement
from ledgerlake.session import new_workspace
from tests.builders import make_landing, money


def statement(number, family, month, institution, accounts, received=0):
    """A delivery of a file with one amount for each account (amounts are made up)."""
    lines = [f"{institution}\tBANK", *[f"{a}\t{money(x)}\t" for a, x in accounts]]
    return number, f"statements/{month}/{family}{month}{institution}.txt", received, lines if accounts else lines[:1]


def test_earlier_files_stand_in_for_missing_ones(spark):
    roster = lambda n, month: (n, f"statements/{month}/instructions/ROSTER.TXT", 0, ["001\tA", "002\tB", "999\tSYSTEM"])
    land = make_landing(spark, [
        roster(1, "202011"), roster(2, "202012"), roster(3, "202101"),
        statement(11, "c2", "202011", "001", [("9000001", 5), ("9000001", 1)]), statement(12, "c1", "202011", "001", [("8000001", 7)]),
        statement(13, "c2", "202012", "002", [("9000001", 10)]), statement(14, "c2", "202012", "001", []),
        statement(15, "c2", "202012", "999", [("9000001", 17), ("9000002", 1)]), statement(16, "c2", "202012", "003", [("9000001", 99)]),
        statement(17, "c2", "202102", "001", [("9000001", 4)])])
    million = lambda x: None if x is None else int(x) // 1_000_000
    rows = lambda n: {(r.period[:7], r.origin, r.account_id): (million(r.amount), million(r.estimated), r.institutions, million(r.reported))
                      for r in system_statement(land, n).collect()}
    everything = {("2020-11", "C2", "9000001"): (6, 0, 1, None), ("2020-11", "C1", "8000001"): (7, 0, 1, None),
                  ("2020-12", "C2", "9000001"): (16, 6, 2, 17), ("2020-12", "C1", "8000001"): (7, 7, 1, None),
                  ("2021-01", "C2", "9000001"): (16, 16, 2, None)}
    assert rows(3) == everything
    assert rows(1) == everything | {("2021-01", "C2", "9000001"): (10, 10, 1, None)}
    assert rows(0)[("2020-12", "C2", "9000001")] == (10, 0, 1, 17)


def test_breaks_with_the_history(spark):
    steady = [100, 102, 98, 101, 99, 100, 103, 97]
    cases = {"sign": -100, "unit": 100_000, "jump": 900, None: 104}
    rows = []
    for account, (cause, last) in enumerate(cases.items()):
        for origin in ("B1", "R1"):
            total = 0
            for month, x in enumerate([*steady, last]):  # January to September
                total = total + x if origin == "R1" else x
                rows.append((f"2021-{month + 1:02d}-01", "001", str(account), origin, total * 1_000_000))
    rows += [("2021-01-01", "001", "0", "B1", None), ("2021-09-01", "002", "0", "B1", 5)]
    frame = spark.createDataFrame(rows, "period string, institution_id string, account_id string, origin string, amount long")
    frame = frame.withColumn("amount", F.col("amount").cast("decimal(26,2)"))
    got = ledger_anomalies(frame).collect()
    assert {(r.account_id, r.origin, r.cause) for r in got} == {
        (str(i), origin, cause) for i, cause in enumerate(cases) if cause for origin in ("B1", "R1")}
    expected = median(steady) * 1e6
    spread = max(1e6, expected / 100, median(abs(x * 1e6 - expected) for x in steady))
    assert len(got) == 6 and all((r.period, r.expected, r.spread) == ("2021-09-01", expected, spread) for r in got)
    assert ledger_anomalies(frame.limit(0)).count() == 0


def test_history_skips_months_without_a_value(spark):
    # Without February, neither it nor March has a year-to-date movement.
    rows = [(f"2021-{m:02d}-01", "001", "1", "R1", m * 10_000_000) for m in (1, 3, 4, 5, 6, 7)] + [("2021-08-01", "001", "1", "R1", 10 ** 12)]
    frame = spark.createDataFrame(rows, "period string, institution_id string, account_id string, origin string, amount long")
    frame = frame.withColumn("amount", F.col("amount").cast("decimal(26,2)"))
    assert ledger_anomalies(frame).count() == 0
    assert [r.period for r in ledger_anomalies(frame, least_months=5).collect()] == ["2021-08-01"]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_register_equals_plain_version(spark, data_dir, size):
    land = landing(spark, f"{data_dir}/{size}")
    location = f"{new_workspace(spark, 'test')}/register"
    got = refresh_jobs.delivery_register(spark, f"{data_dir}/{size}", location).collect()
    files = land.deliveries.filter("kind IN ('b1', 'r1', 'c1', 'c2')").collect()
    lines = defaultdict(list)
    for r in land.raw_lines("statement_line").orderBy("delivery_id", "line_no").collect():
        lines[r.delivery_id].append((r.line_no, r.line))
    arrived = {r.delivery_id: (r.received_at is None, r.received_at or dt.datetime.min, r.delivery_id) for r in files}
    assert sorted(r.delivery_id for r in got) == sorted(arrived)
    data = {d: tuple(x for _, x in lines[d] if x and x != lines[d][0][1]) for d in arrived}
    earliest = {}
    for d in sorted(arrived, key=arrived.get):
        earliest.setdefault(data[d], d)
    for r in got:
        d = r.delivery_id
        copied = earliest[data[d]] if data[d] else d
        assert (r.lines, r.data_lines, r.copy_of) == (len(lines[d]), len(data[d]), copied if copied != d else None)
        assert (r.header_code is None) == (not lines[d])
    assert {r.added_in for r in got} == {1, 2} and any(r.copy_of for r in got)
    # Nothing is left to register; a part that was not finished does not count.
    register = DeliveryRegister(spark, location)
    register.read().drop("added_in").write.parquet(f"{location}/added_in=3")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/added_in=3/_SUCCESS")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, False)
    register.extend(land)
    assert register.read().count() == len(got)


def test_register_of_copies_and_empty_files(spark):
    land = make_landing(spark, [
        statement(1, "c2", "202101", "001", [("9000001", 5), ("9000002", 6)]), statement(2, "c2", "202101", "002", [("9000002", 6), ("9000001", 5)]),
        statement(3, "c2", "202102", "001", [("9000001", 5), ("9000002", 6)], 9), statement(4, "c2", "202102", "002", [], 9),
        statement(5, "c2", "202103", "002", [], 9), (6, "statements/202103/c2202103001.txt", 9, []),
        (7, "statements/202103/c2202103001.txt.tmp", 9, ["001\tBANK"])])
    register = DeliveryRegister(spark, f"{new_workspace(spark, 'test')}/register")
    register.extend(land)
    got = {r.delivery_id: (r.header_code, r.lines, r.data_lines, r.copy_of) for r in register.read().collect()}
    assert got == {1: ("001", 3, 2, None), 2: ("002", 3, 2, None), 3: ("001", 3, 2, 1), 4: ("002", 1, 0, None), 5: ("002", 1, 0, None),
                   6: (None, 0, 0, None)}


def test_each_history_is_put_in_order_once(spark):
    found = ledger_anomalies(spark.range(9).selectExpr(
        "'2021-01-01' period", "string(id) institution_id", "'1' account_id", "'B1' origin", "cast(id as decimal(26,2)) amount"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") <= 4
