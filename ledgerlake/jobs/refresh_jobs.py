"""Jobs that keep lasting tables up to date as deliveries arrive.

Without a ``location`` a job keeps its table in a new folder of the shared
storage.  Each job first brings the table to where it stood at ``cutoff`` (by
default the first day of the data's last month), then, as a call of its own, to
all deliveries, and tells what the second call changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import run_stamp
from ledgerlake.jobs.common import landing, last_month
from ledgerlake.plans import refresh
from ledgerlake.plans.measures import account_master
from ledgerlake.plans.register import DeliveryRegister
from ledgerlake.session import new_workspace
from ledgerlake.sources.statements import statement_files


def _before(land, cutoff: dt.datetime | None):
    """The landing zone as it was at ``cutoff``."""
    month = last_month(land)
    cutoff = cutoff or (run_stamp(month) if month else None)
    return refresh.received(land, F.lit(False) if cutoff is None else F.col("received_at") < F.lit(cutoff))


def refresh_ledger(spark: SparkSession, folder: str, location: str | None = None, cutoff: dt.datetime | None = None) -> DataFrame:
    """Rows and amounts of each month before and after new, late and corrected files came in, and whether it was reloaded."""
    land = landing(spark, folder)
    location = location or f"{new_workspace(spark, 'refresh_ledger')}/ledger"
    refresh.refresh_ledger(_before(land, cutoff), location)
    before = refresh.month_totals(refresh.ledger_table(spark, location).read(), "before")
    reloaded = refresh.refresh_ledger(land, location)
    after = refresh.month_totals(refresh.ledger_table(spark, location).read(), "after")
    totals = statement_files(land).select("period").distinct().join(before, "period", "left").join(after, "period", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    amount = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(26,2)").alias(name)
    return totals.select("period", F.col("period").isin(reloaded).alias("reloaded"), count("rows_before"), count("rows_after"),
                         amount("amount_before"), amount("amount_after"))


def refresh_measures(spark: SparkSession, folder: str, location: str | None = None, cutoff: dt.datetime | None = None) -> DataFrame:
    """The measures of all months after new and corrected files came in, each row new, changed or the same."""
    land = landing(spark, folder)
    table = refresh.MeasuresTable(spark, location or f"{new_workspace(spark, 'refresh_measures')}/table")
    accounts = account_master(land).checkpoint()
    table.refresh(_before(land, cutoff), accounts)
    before = table.measures.read()
    table.refresh(land, accounts)
    return refresh.compared(before, table.measures.read())


def restated_measures(spark: SparkSession, folder: str, days: int = 20) -> DataFrame:
    """Published measures that changed because files arrived or were corrected after their month was closed."""
    return refresh.restated_measures(landing(spark, folder), days)


def delivery_register(spark: SparkSession, folder: str, location: str | None = None, cutoff: dt.datetime | None = None) -> DataFrame:
    """Every delivery of a statement file with its header, its numbers of lines and the earlier delivery it copies."""
    land = landing(spark, folder)
    location = location or f"{new_workspace(spark, 'delivery_register')}/register"
    DeliveryRegister(spark, location).extend(_before(land, cutoff))
    register = DeliveryRegister(spark, location)
    register.extend(land)
    return register.read().drop("content")
