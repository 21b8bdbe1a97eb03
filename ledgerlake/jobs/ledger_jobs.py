"""Jobs that load, backfill, restart and read the ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import landing, last_month
from ledgerlake.plans import ledger as ledger_plan
from ledgerlake.plans import ledger_rules, system
from ledgerlake.plans.close import monthly_close as close_month
from ledgerlake.plans.contracts import LEDGER_MONTH
from ledgerlake.session import new_workspace, small_shuffle_tasks
from ledgerlake.sinks.parquet import read_table, replace_partitions
from ledgerlake.sources.statements import union_statements


def load_ledger(spark: SparkSession, folder: str, period: str | None = None, file_bounds: dict | None = None) -> DataFrame:
    """One month of every roster institution's statements into the ledger, all or nothing.

    ``file_bounds`` gives each family's fewest and most data lines of a file (None: no bound), here and in the jobs
    below; by default a file needs one.
    """
    land = landing(spark, folder)
    period = period or last_month(land)
    path = f"{new_workspace(spark, 'load_ledger')}/ledger_month"
    return ledger_plan.load_ledger(land, period, table_path=path, file_bounds=file_bounds)


def backfill_ledger(spark: SparkSession, folder: str, first: str | None = None,
                    count: int | None = None, file_bounds: dict | None = None) -> DataFrame:
    """Consecutive months of the ledger, stopping at the first month that fails."""
    land = landing(spark, folder)
    ws = new_workspace(spark, "backfill_ledger")
    path = f"{ws}/ledger_month"
    job, written = ledger_plan.backfill(land, first, count, table_path=path, file_bounds=file_bounds)
    job.status().write.mode("overwrite").parquet(f"{ws}/month_status")
    return read_table(spark, path, LEDGER_MONTH.schema)


def resume_backfill(spark: SparkSession, folder: str, first: str | None = None, count: int | None = None,
                    stop_after: str | None = None) -> DataFrame:
    """A backfill stopped after month X and started again equals one uninterrupted run."""
    land = landing(spark, folder)
    ws = new_workspace(spark, "resume_backfill")
    path = f"{ws}/ledger_month"
    months = land.months
    stop_after = stop_after or (first or (months[0] if months else None))
    ledger_plan.backfill(land, first, count, table_path=path, stop_after=stop_after)
    # The restart finds the months the stopped run wrote; it replaces their
    # partitions (never appends), so the table equals one uninterrupted run.
    already = ledger_plan.written_months(spark, path)
    job, written = ledger_plan.backfill(land, first, count, table_path=path)
    rows = [(m, m in already, m in written) for m in job.months]
    spark.createDataFrame(rows, "period string, written_before_restart boolean, written_by_restart boolean") \
        .write.mode("overwrite").parquet(f"{ws}/restart_status")
    return read_table(spark, path, LEDGER_MONTH.schema).select(
        "period", "institution_id", "account_id", "origin", "amount")


def sink_replace_subpartition(spark: SparkSession, folder: str, period: str | None = None,
                              institution: str | None = None) -> DataFrame:
    """Replace one institution of one month of the backfilled ledger, keeping the rest."""
    land = landing(spark, folder)
    path = f"{new_workspace(spark, 'replace_subpartition')}/ledger_month"
    ledger_plan.backfill(land, table_path=path)
    period = period or last_month(land)
    if institution is None:
        row = (land.current_of(["b1", "r1", "c1", "c2"]).where(F.col("period") == period)
               .agg(F.min("institution_id").alias("i")).first())
        institution = row["i"] if row else None
    with small_shuffle_tasks(spark, land.line_bytes):
        rows = union_statements(land, periods=[period], institutions=[institution]).select(*LEDGER_MONTH.names)
        if rows.limit(1).count():
            replace_partitions(rows, path, list(LEDGER_MONTH.partition_by))
    return read_table(spark, path, LEDGER_MONTH.schema).select("period", "institution_id", "account_id", "amount")


def scan_table_periods(spark: SparkSession, folder: str, periods=None) -> DataFrame:
    """The stored ledger for a set of periods only (partition pruning, declared schema)."""
    land = landing(spark, folder)
    path = f"{new_workspace(spark, 'scan_table_periods')}/ledger_month"
    ledger_plan.backfill(land, table_path=path)
    periods = periods if periods is not None else land.months[-2:]
    return read_table(spark, path, LEDGER_MONTH.schema, periods=periods).select(
        "period", "institution_id", "account_id", "origin", "amount")


def monthly_close(spark: SparkSession, folder: str, period: str | None = None, file_bounds: dict | None = None) -> DataFrame:
    """One month through the institution, roster, account, chart and ledger loads."""
    land = landing(spark, folder)
    period = period or last_month(land)
    return close_month(land, period, workspace=new_workspace(spark, "monthly_close"), file_bounds=file_bounds)


def load_with_rules(spark: SparkSession, folder: str, row_rules=ledger_rules.ROW_RULES,
                    month_rules=ledger_rules.MONTH_RULES) -> DataFrame:
    """The ledger loaded under declared SQL rules; each rule's outcome per month."""
    return ledger_rules.load_with_rules(union_statements(landing(spark, folder)),
                                        new_workspace(spark, "load_with_rules"), row_rules, month_rules)


def ledger_balance_check(spark: SparkSession, folder: str, has_totals: bool = False) -> DataFrame:
    """Whether total assets equal liabilities plus equity, per institution and month."""
    return ledger_rules.balance_check(union_statements(landing(spark, folder)), has_totals)


def system_statement(spark: SparkSession, folder: str, months_back: int = 3) -> DataFrame:
    """Each month's statement of the whole banking system, earlier files standing in for missing ones."""
    return system.system_statement(landing(spark, folder), months_back)


def ledger_anomalies(spark: SparkSession, folder: str, distance: float = 10.0) -> DataFrame:
    """Ledger values that break with their account's last twelve months, and the likely cause."""
    return system.ledger_anomalies(union_statements(landing(spark, folder)), distance)
