"""Monthly snapshots: each month's roster and chart of accounts as a partition.

A month is checked on its own (row count, key, nulls, lengths and the
foreign key to the master as the master load leaves it after that month);
a good month replaces its own partition, a bad month writes nothing.  Rows
that fail an excluding rule of the master stay out of the snapshot.  All
months are checked in one grouped pass.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.quality import not_null
from ledgerlake.plans.masters import (MasterReplay, accepted_rows, excluded_rows, month_outcomes, month_stats,
                                      replay)
from ledgerlake.sources.landing import Landing


def master_as_of(master: MasterReplay, periods) -> DataFrame:
    """(period, key) of the master as left after each month in ``periods``."""
    spark = master.landing.spark
    key = master.spec.key
    if not master.ok_months:
        return spark.createDataFrame([], f"period string, {key} string")
    first, last = master.ok_months[0], master.ok_months[-1]
    pairs = [(p, min(p, last)) for p in periods if p >= first]
    if not pairs:
        return spark.createDataFrame([], f"period string, {key} string")
    mapping = spark.createDataFrame(pairs, "period string, state_period string")
    states = master.states().select(F.col("period").alias("state_period"), key)
    return mapping.join(states, "state_period").select("period", key)


class SnapshotLoad:
    """Month-by-month snapshot of a master feed, checked against the master.

    Line-count bounds and rules are those of ``master``.  A roster snapshot only
    needs codes and names to be present; a chart snapshot keeps rows that are
    equal in all columns once, before any other check.
    """

    FILE_KINDS = {"institution": "roster", "account": "chart"}

    def __init__(self, landing: Landing, kind: str, months=None, master: MasterReplay | None = None):
        self.landing = landing
        self.kind = kind
        self.master = master or replay(landing, kind)
        self.spec = self.master.spec
        self.key = self.spec.key
        if kind == "institution":
            self.spec = replace(self.spec, rules=(not_null(self.key), not_null("name")))
        self.raw = self.master.feed
        self._months = months

    @cached_property
    def months(self) -> list[str]:
        if self._months is not None:
            return sorted(self._months)
        rows = self.landing.current_of(self.FILE_KINDS[self.kind]).select("period").distinct().collect()
        return sorted(r["period"] for r in rows)

    def rows(self) -> DataFrame:
        """Snapshot rows before checks: accounts are de-duplicated on all columns."""
        base = self.raw.where(F.col("period").isin(self.months)).select("period", self.key, "name")
        return base.distinct() if self.kind == "account" else base

    def excluded(self) -> DataFrame:
        """Rows of the good months that stayed out of the snapshot, with the rule."""
        return excluded_rows(self.rows().where(F.col("period").isin(self.ok_months)), self.spec)

    @cached_property
    def status_rows(self) -> list:
        """Per-month outcomes: line counts and periods from the file's lines, the
        other checks from the snapshot rows."""
        stats = {r["period"]: r.asDict() for r in month_stats(self.raw, self.spec, self.months).collect()}
        if self.kind == "account":
            for r in month_stats(self.rows(), replace(self.spec, period_check=False), self.months).collect():
                stats[r["period"]].update({k: v for k, v in r.asDict().items() if k != "rows"})
        parent = master_as_of(self.master, self.months)
        orphans = (accepted_rows(self.rows(), self.spec).where(F.col(self.key).isNotNull())
                   .join(parent, ["period", self.key], "left_anti").select("period").distinct())
        unknown = {r["period"] for r in orphans.collect()}
        out = month_outcomes(stats.values(), self.spec, self.months)
        for r in out:
            if r["period"] in unknown:
                r["failed_checks"].append("foreign_key")
                r["ok"] = False
        return out

    @cached_property
    def ok_months(self) -> list[str]:
        return [r["period"] for r in self.status_rows if r["ok"]]

    def snapshot(self, months=None) -> DataFrame:
        """Rows of the good months (one per period and key)."""
        ok = self.ok_months if months is None else [m for m in self.ok_months if m in months]
        return accepted_rows(self.rows().where(F.col("period").isin(ok)), self.spec)
