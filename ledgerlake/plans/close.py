"""Monthly close: one month's raw files through the five loads, in order.

Steps: institutions, institution snapshot, accounts, chart snapshot, ledger.
Each starts from the tables left by loading every earlier month in order;
the first failing step ends the run and later steps write nothing.  Roster and
chart are parsed once and shared between the steps, and every step validates
the whole month before it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans import contracts
from ledgerlake.plans.ledger import LedgerLoad
from ledgerlake.plans.masters import ACCOUNT, INSTITUTION, MasterReplay, MasterSpec, master_feed
from ledgerlake.plans.snapshots import SnapshotLoad
from ledgerlake.session import shared_root
from ledgerlake.sinks.parquet import publish_master, replace_partitions, write_table
from ledgerlake.sources.landing import Landing

STEPS = ("load_institutions", "load_institutions_month", "load_accounts", "load_accounts_month", "load_ledger")


def month_of_master(landing: Landing, spec: MasterSpec, period: str) -> tuple[MasterReplay, MasterReplay]:
    """The master before month ``period`` and the one with it.

    A failing earlier month ends the history before ``period``, not ``period`` itself.
    """
    shared_root(landing.spark)
    feed = master_feed(landing, spec).where(F.col("period") <= period).checkpoint()
    before = MasterReplay(landing, spec, [m for m in landing.months if m < period], feed=feed)
    return before, MasterReplay(landing, spec, [*before.ok_months, period], feed=feed)


def monthly_close(landing: Landing, period: str, workspace: str, accounts: MasterSpec = ACCOUNT,
                  institutions: MasterSpec = INSTITUTION, file_bounds: dict | None = None) -> DataFrame:
    """Run the five loads for ``period``; one row per step: step, ok, rows_written.

    ``rows_written`` of a master load counts the whole master, which the load writes anew.
    """
    written: list[int] = []

    def load_master(spec: MasterSpec, contract) -> MasterReplay | None:
        before, after = month_of_master(landing, spec, period)
        if period not in after.ok_months:
            return None
        table = f"{workspace}/{spec.name}"
        write_table(before.final().select(*contract.names), table)
        publish_master(after.final().select(*contract.names), table, contract.schema,
                       f"{workspace}/backup/{spec.name}", period)
        written.append(after.final().count())
        return after

    def load_snapshot(kind: str, master: MasterReplay, contract) -> SnapshotLoad | None:
        job = SnapshotLoad(landing, kind, [period], master)
        return job if save_month(job.snapshot() if job.ok_months else None, contract) else None

    def save_month(rows: DataFrame | None, contract) -> bool:
        if rows is None:
            return False
        path = f"{workspace}/{contract.name}"
        replace_partitions(rows.select(*contract.names), path, list(contract.partition_by))
        written.append(landing.spark.read.schema(contract.schema).parquet(path).count())
        return True

    def run() -> None:
        if (institution := load_master(institutions, contracts.INSTITUTION)) is None:
            return
        if (roster := load_snapshot("institution", institution, contracts.INSTITUTION_MONTH)) is None:
            return
        if (account := load_master(accounts, contracts.ACCOUNT)) is None:
            return
        if (chart := load_snapshot("account", account, contracts.ACCOUNT_MONTH)) is None:
            return
        job = LedgerLoad(landing, [period], file_bounds, institutions_month=roster, accounts_month=chart)
        save_month(job.ledger([period]) if job.ok_months else None, contracts.LEDGER_MONTH)

    run()
    done = len(written)
    rows = [(step, True, written[i]) if i < done else (step, False if i == done else None, 0)
            for i, step in enumerate(STEPS)]
    return landing.spark.createDataFrame(rows, "step string, ok boolean, rows_written bigint")
