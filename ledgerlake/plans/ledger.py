"""The ledger: every roster institution's four statement files of a month, all or nothing.

A month is loaded only when every check passes for the whole month; then
its rows replace the month's (period, institution) partitions.  Checks of
all months are grouped by period in one pass, so a backfill of K months
reads the statement lines once instead of K times, and only the per-month
outcomes reach the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.periods import add_months
from ledgerlake.operators.quality import collect_period_stats
from ledgerlake.plans.contracts import LEDGER_MONTH
from ledgerlake.plans.snapshots import SnapshotLoad
from ledgerlake.session import small_shuffle_tasks
from ledgerlake.sinks.parquet import read_table, replace_partitions
from ledgerlake.sources.landing import STATEMENT_FAMILIES, Landing
from ledgerlake.sources.statements import control_headers, statement_files, union_statements

# Usual data lines per statement file, per family (inclusive); the row-count report compares files with them.
DEFAULT_FILE_BOUNDS = {"b1": (10, 1000), "r1": (10, 1000), "c1": (10, 1000), "c2": (1, 1000)}
# What a load accepts by default: files grow with the accounts on the charts, so there is no upper bound.
LOAD_FILE_BOUNDS = {family: (1, None) for family in STATEMENT_FAMILIES}
LEDGER_COLUMNS = LEDGER_MONTH.names


def bounds_frame(spark, bounds: dict) -> DataFrame:
    return spark.createDataFrame([(f, lo, hi) for f, (lo, hi) in bounds.items()],
                                 "family string, min_rows bigint, max_rows bigint")


def within_bounds(rows: Column) -> Column:
    """Whether a number of rows lies between the columns min_rows and max_rows; null is no bound."""
    return F.coalesce(rows >= F.col("min_rows"), F.lit(True)) & F.coalesce(rows <= F.col("max_rows"), F.lit(True))


class LedgerLoad:
    """Load checks and rows of the ledger for a list of months."""

    def __init__(self, landing: Landing, months, file_bounds: dict | None = None,
                 institutions_month: SnapshotLoad | None = None, accounts_month: SnapshotLoad | None = None):
        self.landing = landing
        self.months = sorted(months)
        self.file_bounds = dict(LOAD_FILE_BOUNDS if file_bounds is None else file_bounds)
        self.institutions_month = institutions_month or SnapshotLoad(landing, "institution", self.months)
        self.accounts_month = accounts_month or SnapshotLoad(landing, "account", self.months)

    @cached_property
    def roster(self) -> DataFrame:
        """(period, institution_id) of every roster record of the months."""
        return (self.institutions_month.raw.where(F.col("period").isin(self.months))
                .select("period", "institution_id").distinct())

    def files(self) -> DataFrame:
        """Current statement files of roster institutions."""
        files = statement_files(self.landing, periods=self.months)
        return files.join(self.roster, ["period", "institution_id"], "left_semi")

    def expected(self) -> DataFrame:
        fams = F.array(*[F.lit(f) for f in STATEMENT_FAMILIES])
        return self.roster.select("period", "institution_id", F.explode(fams).alias("family"))

    def rows(self) -> DataFrame:
        """Ledger rows (with delivery_id and line_no) of roster institutions' files."""
        return union_statements(self.landing, files=self.files())

    def key_file_counts(self) -> DataFrame:
        """Ledger rows aggregated per (period, institution, account, delivery) with
        the counts every row check needs, from a single pass over the rows.

        Foreign keys are looked up afterwards, the institution once per file and
        the account once per key.  The aggregation combines map-side, so a key
        repeated on a large share of the rows never lands whole in one task; the
        per-key roll-up reads this aggregated frame.
        """
        rows = self.rows()
        any_null = F.lit(False)
        for c in LEDGER_COLUMNS:
            any_null = any_null | F.col(c).isNull()
        inst = (self.institutions_month.snapshot().select("period", "institution_id").distinct()
                .withColumn("_in_roster", F.lit(True)))
        acc = (self.accounts_month.snapshot().select("period", "account_id").distinct()
               .withColumn("_in_chart", F.lit(True)))
        counts = rows.groupBy("period", "institution_id", "account_id", "delivery_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(any_null).alias("nulls"),
            F.count_if(F.length("account_id") != 7).alias("bad_accounts"))
        listed = self.files().join(inst, ["period", "institution_id"], "left").select("delivery_id", "_in_roster")
        orphans = lambda missing: F.when(missing, F.col("n")).otherwise(0)
        return (counts.join(self.landing.per_file(listed), "delivery_id", "left")
                .join(acc, ["period", "account_id"], "left")
                .withColumns({"institution_orphans": orphans(F.col("_in_roster").isNull()),
                              "account_orphans": orphans(F.col("account_id").isNotNull() & F.col("_in_chart").isNull())}))

    @cached_property
    def status_rows(self) -> list:
        spark = self.landing.spark
        files = self.files()
        have = files.select("period", "institution_id", F.col("kind").alias("family"))
        missing = (self.expected().join(have, ["period", "institution_id", "family"], "left_anti")
                   .groupBy("period").agg(F.count(F.lit(1)).alias("missing_files")))
        kf = self.key_file_counts()
        per_key = kf.groupBy("period", "institution_id", "account_id").agg(
            *[F.sum(c).alias(c) for c in ("n", "nulls", "bad_accounts", "institution_orphans", "account_orphans")])
        row_stats = per_key.groupBy("period").agg(
            F.sum("n").alias("ledger_rows"), F.count_if(F.col("n") > 1).alias("repeated"),
            F.sum("nulls").alias("null_rows"), F.sum("bad_accounts").alias("bad_accounts"),
            F.sum("institution_orphans").alias("institution_orphans"),
            F.sum("account_orphans").alias("account_orphans"))
        # Counted from the rows, not from the keys: a task then holds one count for each file.
        counts = self.rows().groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"))
        per_file = (files.join(counts, "delivery_id", "left")
                    .join(F.broadcast(bounds_frame(spark, self.file_bounds)), F.col("kind") == F.col("family"), "left")
                    .select("period", F.coalesce("rows", F.lit(0)).alias("rows"), "min_rows", "max_rows"))
        bad_counts = (per_file.where(~within_bounds(F.col("rows")))
                      .groupBy("period").agg(F.count(F.lit(1)).alias("bad_counts")))
        headers = control_headers(self.landing, files)
        bad_headers = (headers.where(~F.col("header_code").eqNullSafe(F.col("path_code")))
                       .groupBy("period").agg(F.count(F.lit(1)).alias("bad_headers")))
        roster_size = self.roster.groupBy("period").agg(F.count(F.lit(1)).alias("roster"))
        stats = collect_period_stats(roster_size, missing, bad_counts, bad_headers, row_stats)
        # Check name -> the statistic that must be 0 for the month to pass.
        counted = (("files_missing", "missing_files"), ("row_count", "bad_counts"), ("header_key", "bad_headers"),
                   ("primary_key", "repeated"), ("not_null", "null_rows"), ("account_id_length", "bad_accounts"),
                   ("foreign_key_institution_month", "institution_orphans"),
                   ("foreign_key_account_month", "account_orphans"))
        out = []
        for m in self.months:
            st = stats.get(m, {})
            failed = [] if st.get("roster") else ["roster_empty"]
            failed += [check for check, stat in counted if st.get(stat)]
            out.append({"period": m, "rows": st.get("ledger_rows") or 0, "failed_checks": failed, "ok": not failed})
        return out

    def status(self) -> DataFrame:
        rows = [(r["period"], r["rows"], r["failed_checks"], r["ok"]) for r in self.status_rows]
        return self.landing.spark.createDataFrame(rows, "period string, rows bigint, failed_checks array<string>, ok boolean")

    @cached_property
    def ok_months(self) -> list[str]:
        return [r["period"] for r in self.status_rows if r["ok"]]

    @cached_property
    def first_failure(self) -> str | None:
        for r in self.status_rows:
            if not r["ok"]:
                return r["period"]
        return None

    def months_before_failure(self) -> list[str]:
        f = self.first_failure
        return [m for m in self.months if f is None or m < f]

    def ledger(self, months) -> DataFrame:
        """Ledger-contract rows of the given months."""
        return (self.rows().where(F.col("period").isin(list(months))).select(*LEDGER_COLUMNS))


def load_ledger(landing: Landing, period: str, table_path: str | None = None, **kw) -> DataFrame:
    """Validate one month and, when it passes, replace its partitions; returns its rows."""
    job = LedgerLoad(landing, [period], **kw)
    if period not in job.ok_months:
        return landing.spark.createDataFrame([], LEDGER_MONTH.schema)
    rows = job.ledger([period])
    if table_path is not None:
        replace_partitions(rows, table_path, LEDGER_MONTH.partition_by)
        return read_table(landing.spark, table_path, LEDGER_MONTH.schema, periods=[period])
    return rows


def backfill(landing: Landing, first: str | None = None, count: int | None = None,
             table_path: str | None = None, stop_after: str | None = None, **kw):
    """Load months first..first+count-1 in order; stop at the first failing month.

    Returns (job, written months).  Every month before the first failure is
    written in a single partitioned write; months already in the table are
    replaced, never appended.  ``stop_after`` simulates an interruption: only
    the months up to it are written.
    """
    months = landing.months if first is None else [add_months(first, i) for i in range(count or 0)] \
        if count is not None else [m for m in landing.months if m >= add_months(first, 0)]
    if first is None and count is not None:
        months = months[:count]
    job = LedgerLoad(landing, months, **kw)
    with small_shuffle_tasks(landing.spark, landing.line_bytes):
        good = job.months_before_failure()
        if stop_after is not None:
            good = [m for m in good if m <= stop_after]
        if table_path is not None and good:
            replace_partitions(job.ledger(good), table_path, LEDGER_MONTH.partition_by)
    return job, good


def written_months(spark, table_path: str) -> list[str]:
    """Months present in a ledger table (its partition folders)."""
    df = read_table(spark, table_path, LEDGER_MONTH.schema)
    return sorted(r["period"] for r in df.select("period").distinct().collect())
