"""Tables that are brought up to date after new, late and corrected deliveries.

Each refresh compares the current delivery of every statement file with what the
table holds, and works on the months that differ.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import sum_amount
from ledgerlake.functions.periods import add_months
from ledgerlake.plans import measures as m
from ledgerlake.plans.contracts import MEASURES_MONTH
from ledgerlake.session import shared_root
from ledgerlake.sinks.lasting import LastingTable, periods_of
from ledgerlake.sources.landing import Landing
from ledgerlake.sources.statements import statement_files, union_statements

STATEMENT_ROWS = ("delivery_id bigint, line_no int, period string, institution_id string, account_id string, origin string, "
                  "amount_local decimal(26,2), amount_indexed decimal(26,2), amount_fx_indexed decimal(26,2), "
                  "amount_foreign decimal(26,2), amount decimal(26,2)")
ACCOUNT_SUMS = "delivery_id bigint, period string, institution_id string, account_id string, amount decimal(26,2)"


def received(landing: Landing, condition: Column) -> Landing:
    """The landing zone with those deliveries only that meet a condition."""
    return replace(landing, file_delivery=landing.file_delivery.filter(condition), _extra={})


def ledger_table(spark: SparkSession, location: str) -> LastingTable:
    return LastingTable(spark, location, STATEMENT_ROWS)


def refresh_ledger(landing: Landing, location: str) -> list[str]:
    """Bring the statement rows at ``location`` up to date; returns the months that were loaded anew.

    A month is loaded if one of its files is new or has another current
    delivery than the table holds.  If there is none, nothing is written.
    """
    table = ledger_table(landing.spark, location)
    files = statement_files(landing)
    changed = periods_of(table.changed_files(files))
    if changed:
        table.publish(union_statements(landing, periods=changed), changed, files)
    return changed


def month_totals(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.groupBy("period").agg(F.count("*").alias(f"rows_{suffix}"), sum_amount(F.col("amount")).alias(f"amount_{suffix}"))


class MeasuresTable:
    """The measures of every month but the first, kept up to date from sums that are stored for each delivery.

    When a file is corrected, the sums of its old delivery are left out and
    those of the new one come in, so lines of unchanged files are never read
    again.  A file affects its own month and the next.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.sums = LastingTable(spark, f"{location.rstrip('/')}/account_sums", ACCOUNT_SUMS)
        self.measures = LastingTable(spark, f"{location.rstrip('/')}/measures", MEASURES_MONTH.ddl)

    def refresh(self, landing: Landing, accounts: DataFrame) -> list[str]:
        """Returns the months whose measures were computed anew; ``accounts`` is the account master."""
        files = statement_files(landing)
        new = self.sums.changed_files(files)
        changed = periods_of(new)
        if changed:
            added = (union_statements(landing, files=new).groupBy("delivery_id", "period", "institution_id", "account_id")
                     .agg(sum_amount(F.col("amount")).alias("amount")))
            kept = self.sums.read(changed).join(files.select("delivery_id"), "delivery_id", "left_semi")
            self.sums.publish(kept.unionByName(added), changed, files)
        # The measures have a record of their own: if the last refresh broke off between the two tables, they still lag behind.
        outdated = periods_of(self.measures.changed_files(files))
        if not outdated:
            return []
        with_files = periods_of(files)
        measured = set(with_files[1:])
        before = set(periods_of(self.measures.record())[1:])
        affected = sorted((set(outdated) | {add_months(p, 1) for p in outdated} | (measured - before)) & measured)
        needed = sorted({*affected, *(add_months(p, -1) for p in affected)})
        rows = m.measures(m.two_periods(m.of_classified(self.sums.read(needed), accounts), affected), accounts)
        self.measures.publish(rows.select(*MEASURES_MONTH.names), sorted({*affected, with_files[0]}), files)
        return affected


def compared(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` with ``status``: new if its key is not in ``before``, changed if a measure differs, else same."""
    keys = ["period", *m.GROUP_KEYS]
    old = before.select(*[F.col(k).alias(f"_{k}") for k in keys], F.struct(*m.MEASURE_NAMES).alias("_old"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    status = F.when(F.col("_old").isNull(), "new").when(F.col("_old").eqNullSafe(F.struct(*m.MEASURE_NAMES)), "same").otherwise("changed")
    return after.join(old, same_key, "left").select(*after.columns, status.alias("status"))


def restated_measures(landing: Landing, days: int = 20) -> DataFrame:
    """(period, group, measure, published, latest, change) for each measure that changed after its month was closed.

    A month is closed ``days`` days after the next one begins.  ``published``
    takes each file's current delivery among those received by then, for the
    month and the one before it; ``latest`` takes all deliveries.  Lines are
    read once, and only for months in which the two choices differ.
    """
    shared_root(landing.spark)
    months = landing.months
    day = lambda k: F.date_add(F.add_months(F.to_date("period"), 1 + k), days)
    closes = lambda k: F.make_timestamp(F.year(day(k)), F.month(day(k)), F.day(day(k)), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    arrived = F.struct("received_at", "delivery_id")
    own = landing.deliveries.filter(F.col("kind").isin("b1", "r1", "c1", "c2"))
    chosen = own.groupBy("file_path", "period").agg(
        *[F.max(F.when(F.col("received_at") <= closes(k), arrived)).getField("delivery_id").alias(name)
          for k, name in enumerate(("own_close", "next_close"))], F.max(arrived).getField("delivery_id").alias("latest"))
    # The choice as of a month's own close counts for that month, that as of the next close for the next month.
    late = chosen.select("*", (~F.col("own_close").eqNullSafe(F.col("latest"))).alias("a"),
                         (~F.col("next_close").eqNullSafe(F.col("latest"))).alias("b")).filter("a OR b").select("period", "a", "b").distinct().collect()
    affected = {r.period for r in late if r.a} | {add_months(r.period, 1) for r in late if r.b}
    affected = sorted(affected & set(months[1:]))
    needed = sorted({*affected, *(add_months(p, -1) for p in affected)})
    files = (own.join(chosen, ["file_path", "period"]).filter(F.col("period").isin(needed))
             .select(*own.columns, *[F.coalesce(F.col("delivery_id") == F.col(c), F.lit(False)).alias(f"is_{c}")
                                     for c in ("own_close", "next_close", "latest")])
             .filter("is_own_close OR is_next_close OR is_latest"))
    sums = (union_statements(landing, files=files.select(*own.columns)).groupBy("delivery_id", "period", "institution_id", "account_id")
            .agg(sum_amount(F.col("amount")).alias("amount")).checkpoint())
    flagged = sums.join(landing.per_file(files.select("delivery_id", "is_own_close", "is_next_close", "is_latest")), "delivery_id")
    accounts = m.account_master(landing)
    keys = ("period", *m.GROUP_KEYS)

    def side(name: str, current: str, previous: str) -> DataFrame:
        pairs = m.two_periods(flagged, affected, F.col(current), F.col(previous))
        values = m.measures(pairs, accounts)
        return values.select(*keys, F.lit(name).alias("side"), *m.MEASURE_NAMES)

    both = side("published", "is_own_close", "is_next_close").unionByName(side("latest", "is_latest", "is_latest"))
    value = lambda name, s: sum_amount(F.when(F.col("side") == s, F.col(name)))
    found = both.groupBy(*keys).agg(F.array(*[
        F.struct(F.lit(name).alias("measure"), value(name, "published").alias("published"), value(name, "latest").alias("latest"))
        for name in m.MEASURE_NAMES]).alias("measures")).select(*keys, F.inline("measures"))
    return found.filter("published != latest").withColumn("change", (F.col("latest") - F.col("published")).cast("decimal(26,2)"))
