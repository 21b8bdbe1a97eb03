"""Lasting tables: only months with new or corrected files are loaded again, and the result equals a full load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import refresh_jobs
from ledgerlake.jobs.common import landing
from ledgerlake.plans import refresh
from ledgerlake.session import new_workspace
from ledgerlake.sources.statements import statement_files, union_statements

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def land(spark, data_dir):
    return landing(spark, f"{data_dir}/sf0.001")


def as_bag(frame, columns=None):
    return sorted(map(tuple, frame.select(*(columns or frame.columns)).collect()), key=str)


def test_refreshed_ledger_equals_a_full_load(spark, land, data_dir):
    location = f"{new_workspace(spark, 'test')}/ledger"
    rows = {r.period: r for r in refresh_jobs.refresh_ledger(spark, f"{data_dir}/sf0.001", location).collect()}
    table = refresh.ledger_table(spark, location)
    assert as_bag(table.read()) == as_bag(union_statements(land), table.read().columns)
    assert refresh.refresh_ledger(land, location) == [] and table.last_load() == 2
    cutoff = dt.datetime.fromisoformat(land.months[-1]).replace(tzinfo=UTC)
    first = {r.file_path: r.delivery_id for r in statement_files(refresh.received(land, F.col("received_at") < F.lit(cutoff))).collect()}
    files = statement_files(land).collect()
    changed = {r.period for r in files if first.get(r.file_path) != r.delivery_id}
    assert {p for p, r in rows.items() if r.reloaded} == changed and set(rows) == {r.period for r in files}
    assert changed and changed != set(rows)
    assert all(r.rows_before == r.rows_after and r.amount_before == r.amount_after for r in rows.values() if not r.reloaded)


def test_month_without_rows_loses_its_old_ones_and_a_broken_load_changes_nothing(spark):
    table = refresh.LastingTable(spark, f"{new_workspace(spark, 'test')}/t", "period string, x int")
    files = lambda *rows: spark.createDataFrame(rows, "file_path string, delivery_id bigint, period string")
    rows = spark.createDataFrame([("2020-01-01", 1), ("2020-02-01", 2)], "period string, x int")
    assert table.read().count() == 0 and table.last_load() == 0
    both = files(("a", 1, "2020-01-01"), ("b", 2, "2020-02-01"))
    table.publish(rows, ["2020-01-01", "2020-02-01"], both)
    # A load that wrote its months but not its record.
    rows.withColumn("x", F.lit(9)).write.partitionBy("period").parquet(f"{table.location}/data/load=2")
    assert as_bag(table.read()) == [("2020-01-01", 1), ("2020-02-01", 2)]
    table.publish(rows.limit(0), ["2020-02-01"], files(("a", 1, "2020-01-01"), ("b", 3, "2020-02-01")))
    assert as_bag(table.read()) == [("2020-01-01", 1)] and as_bag(table.read(load=1)) == [("2020-01-01", 1), ("2020-02-01", 2)]
    assert table.changed_files(both).count() == 1
