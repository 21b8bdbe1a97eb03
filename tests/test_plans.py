"""Plan properties: no Python evaluation, pruned partitions, broadcast per-file joins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.amounts import parse_amount
from ledgerlake.jobs import landing_jobs, ledger_jobs
from ledgerlake.plans.contracts import LEDGER_MONTH
from ledgerlake.session import new_workspace, small_shuffle_tasks
from ledgerlake.sinks.parquet import read_table, replace_partitions
from ledgerlake.sources import statements
from ledgerlake.sources.landing import Landing
from tests.builders import make_landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_rows_stay_in_the_jvm_and_broadcast_files(spark, data_dir):
    land = Landing.read(spark, f"{data_dir}/sf0.01")
    plan = plan_of(statements.union_statements(land))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_period_filter_prunes_partitions_and_keeps_codes(spark):
    path = f"{new_workspace(spark, 'plans')}/ledger"
    rows = [(p, i, "1000001", "B1", *[Decimal("1.00")] * 5)
            for p in ("2023-01-01", "2023-02-01", "2023-03-01") for i in ("001", "010")]
    replace_partitions(spark.createDataFrame(rows, LEDGER_MONTH.ddl), path, ["period", "institution_id"])
    df = read_table(spark, path, LEDGER_MONTH.schema, periods=["2023-02-01"])
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(period" in plan and "2023-02-01" in plan
    got = sorted((r["period"], r["institution_id"]) for r in df.collect())
    assert got == [("2023-02-01", "001"), ("2023-02-01", "010")]


def test_sql_stage_chain_is_one_plan(spark, data_dir):
    df = landing_jobs.ledger_totals_sql(spark, f"{data_dir}/sf0.001")
    assert not any(node in plan_of(df) for node in PYTHON_NODES)
    assert df.columns == ["period", "institution_id", "origin", "rows", "null_amounts", "amount", "amount_millions"]


def test_shuffle_tasks_stay_small_as_the_input_grows(spark):
    keys = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    settings = lambda: [spark.conf.get(k, None) for k in keys]
    before = settings()
    with small_shuffle_tasks(spark, 4_000_000_000, task_bytes=4_000_000):
        assert settings() == ["4000000", "1001"]
    assert settings() == before


def test_amounts_are_parsed_without_a_character_table(spark):
    frame = spark.createDataFrame([("-0000000000012,50",), ("1,2,3",)], "t string").select(parse_amount(F.col("t")).alias("a"))
    assert [None if r.a is None else int(r.a) for r in frame.collect()] == [-12_500_000, None]
    assert "translate(" not in frame._jdf.queryExecution().optimizedPlan().toString()


def test_scan_tasks_stay_small_however_large_a_file_is(spark):
    path = f"{new_workspace(spark, 'plans')}/lines"
    spark.range(300_000).selectExpr("id", "uuid() AS line").coalesce(1).write.parquet(path)
    with small_shuffle_tasks(spark, 10_000_000, task_bytes=1_000_000):
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 10


def test_conditions_on_parsed_fields_do_not_split_lines_again(spark):
    land = make_landing(spark, [(1, "statements/202301/c1202301001.txt", 1, ["001\tBANK", "1000001\t 5,00\t", "22\t 1,00\t"])])
    rows = statements.union_statements(land).where(F.length("account_id") == 7)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [(r.account_id, int(r.amount)) for r in rows.collect()] == [("1000001", 5_000_000)]


def test_replaced_institution_is_written_in_small_tasks(spark, data_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(ledger_jobs, "replace_partitions",
                        lambda *args: seen.append(spark.conf.get("spark.sql.files.maxPartitionBytes")))
    ledger_jobs.sink_replace_subpartition(spark, f"{data_dir}/sf0.001")
    assert seen == [str(4 * 1024 * 1024)]
