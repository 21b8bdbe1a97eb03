"""Master tables loaded month by month: business lines, products, institutions, accounts.

Each month's feed is merged onto the master left by the previous month
(absent keys are kept).  A month whose feed fails a check changes nothing and
ends the sequence; rows that fail an excluding rule stay out of the merge and
the month goes on.  Instead of one Spark job per month, the whole history is
computed in one pass:

* the checks of every month are one grouped aggregation; only the per-month
  outcomes (one row per calendar month) reach the driver, to find the first
  failing month;
* the master after the last good month is one aggregation per key over the
  months in which the key was delivered, with change flags from a ``lag``
  window partitioned by key (a key has at most one row per month, so no
  window partition grows with the data);
* the master *as left after each month* (needed for backups and for the
  monthly snapshots' foreign keys) is the same window over a per-key month
  spine.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.periods import add_months, month_sequence
from ledgerlake.operators.quality import (ERROR, WARNING, WARNING_EXCLUDE, Rule, failed_rule_names, length_rules,
                                          not_null, repeated_keys)
from ledgerlake.sources import catalogs
from ledgerlake.sources.landing import Landing


def month_stamp(period: Column) -> Column:
    """A month's run stamp: its first day at 00:00 UTC."""
    d = F.to_date(period)
    return F.make_timestamp(F.year(d), F.month(d), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


@dataclass(frozen=True)
class MasterSpec:
    """Contract of a master table and of the checks on its monthly feed.

    ``repeats`` is the severity of a key on several lines of one month: an
    error fails the month, an exclusion drops all lines of that key.
    """

    name: str
    key: str
    columns: tuple
    rules: tuple
    min_rows: int | None = None
    max_rows: int | None = None
    old_value: tuple = ()
    stamps: tuple = ()
    unmapped: tuple = ()
    defaults: dict = field(default_factory=dict)
    period_check: bool = False
    repeats: str = ERROR

    def with_bounds(self, min_rows: int | None, max_rows: int | None) -> "MasterSpec":
        """The same master with other bounds on its feed's lines (None: no bound)."""
        return replace(self, min_rows=min_rows, max_rows=max_rows)

    def strict(self) -> "MasterSpec":
        """The same master with rows that fail the month instead of being excluded."""
        rules = tuple(replace(r, severity=ERROR) if r.severity == WARNING_EXCLUDE else r for r in self.rules)
        return replace(self, rules=rules, repeats=ERROR)

    def excluding_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.severity == WARNING_EXCLUDE]

    def tracking_columns(self) -> list[str]:
        out = []
        for c in self.columns:
            if c in self.old_value:
                out.append(f"{c}_old")
            if c in self.stamps:
                out += [f"{c}_changed_at", f"{c}_changed_by"]
        return out


BUSINESS_LINE = MasterSpec(
    "business_line", "business_line_id", ("name",),
    rules=(not_null("business_line_id"), not_null("name")),
    min_rows=3, max_rows=100, old_value=("name",), stamps=("name",))

PRODUCT = MasterSpec(
    "product", "product_id", ("name",),
    rules=(not_null("product_id"), *length_rules("product_id", 2, 10),
           not_null("name"), *length_rules("name", 5, 100)),
    min_rows=2, max_rows=100, old_value=("name",))

INSTITUTION = MasterSpec(
    "institution", "institution_id", ("name",),
    rules=(not_null("institution_id"), *length_rules("institution_id", 3, 3),
           not_null("name"), *length_rules("name", 5, 100)),
    min_rows=10, max_rows=100)

ACCOUNT = MasterSpec(
    "account", "account_id", ("name",),
    rules=(not_null("account_id", severity=WARNING_EXCLUDE), *length_rules("account_id", 7, 7, WARNING_EXCLUDE),
           not_null("name", severity=WARNING_EXCLUDE), *length_rules("name", 5, 100, WARNING_EXCLUDE),
           Rule("name_short", "char_length(name) <= 10", WARNING, "1", "account name of at most 10 characters")),
    min_rows=1, old_value=("name",), stamps=("name",),
    unmapped=("business_line_id", "product_id", "concept"), period_check=True, repeats=WARNING_EXCLUDE)

SPECS = {s.name: s for s in (BUSINESS_LINE, PRODUCT, INSTITUTION, ACCOUNT)}


def master_feed(landing: Landing, spec: MasterSpec) -> DataFrame:
    """The monthly feed of a master: period, delivery_id, line_no and its columns."""
    if spec.name == "business_line":
        return catalogs.business_line_feed(landing)
    if spec.name == "product":
        return catalogs.product_feed(landing)
    if spec.name == "institution":
        return catalogs.roster_records(landing)
    if spec.name == "account":
        return catalogs.chart_feed(landing)
    raise ValueError(spec.name)


def accepted_rows(rows: DataFrame, spec: MasterSpec) -> DataFrame:
    """(period, key, columns) of the rows that no excluding rule drops.

    A key on several lines of a month loses all of them, so counting lines per
    key finds the single ones: one aggregation that combines map-side.
    """
    if spec.repeats == WARNING_EXCLUDE:
        rows = (rows.groupBy("period", spec.key)
                .agg(F.count(F.lit(1)).alias("_n"), *[F.min(c).alias(c) for c in spec.columns]).where("_n = 1"))
    for rule in spec.excluding_rules():
        rows = rows.where(rule.holds())
    return rows.select("period", spec.key, *spec.columns)


def excluded_rows(rows: DataFrame, spec: MasterSpec) -> DataFrame:
    """The rows that ``accepted_rows`` drops, once for each ``rule`` that they fail."""
    rules = spec.excluding_rules()
    out = rows
    if spec.repeats == WARNING_EXCLUDE:
        repeated = repeated_keys(rows, [spec.key], ["period"]).select("period", spec.key, F.lit(True).alias("_repeated"))
        out = rows.join(repeated, ["period", spec.key], "left")
        rules.append(Rule(f"{spec.key}_unique", "_repeated IS NULL"))
    return out.select(*rows.columns, F.explode(failed_rule_names(rules)).alias("rule"))


def month_stats(feed: DataFrame, spec: MasterSpec, months: list[str]) -> DataFrame:
    """Per month of ``months`` with feed rows: rows, repeated keys, failures per rule
    and, with a period check, the range of the year and month columns.

    Two aggregations: per (month, key), which combines map-side, then per month.
    """
    rows = feed.where(F.col("period").isin(months))
    per_key = [F.count(F.lit(1)).alias("_n")] + [F.count_if(r.fails()).alias(f"failed_{r.name}") for r in spec.rules]
    if spec.period_check:
        per_key += [F.min("year").alias("min_year"), F.max("year").alias("max_year"),
                    F.min("month").alias("min_month"), F.max("month").alias("max_month")]
    k = rows.groupBy("period", spec.key).agg(*per_key)
    per_month = [F.sum("_n").alias("rows"),
                 F.count_if(F.col(spec.key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys")]
    per_month += [F.sum(f"failed_{r.name}").alias(f"failed_{r.name}") for r in spec.rules]
    if spec.period_check:
        per_month += [F.min("min_year").alias("min_year"), F.max("max_year").alias("max_year"),
                      F.min("min_month").alias("min_month"), F.max("max_month").alias("max_month")]
    return k.groupBy("period").agg(*per_month)


def month_outcomes(stats_rows, spec: MasterSpec, months: list[str]) -> list[dict]:
    """Per calendar month: rows, failed checks, warnings and ok (months without a
    file have 0 rows and fail their row-count check)."""
    by_month = {r["period"]: r for r in stats_rows}
    out = []
    for m in months:
        r = by_month.get(m)
        rows = int(r["rows"]) if r is not None else 0
        failed, warned = [], []
        if not ((spec.min_rows is None or rows >= spec.min_rows) and (spec.max_rows is None or rows <= spec.max_rows)):
            failed.append("row_count")
        if r is not None and r["repeated_keys"]:
            (failed if spec.repeats == ERROR else warned).append(f"{spec.key}_unique")
        for rule in spec.rules:
            if r is not None and r[f"failed_{rule.name}"]:
                (failed if rule.severity == ERROR else warned).append(rule.name)
        if spec.period_check:
            year, month = int(m[:4]), int(m[5:7])
            good = r is not None and (r["min_year"], r["max_year"], r["min_month"], r["max_month"]) == (year, year, month, month)
            if not good:
                failed.append("period_matches")
        out.append({"period": m, "rows": rows, "failed_checks": failed, "warnings": warned, "ok": not failed})
    return out


def month_checks(feed: DataFrame, spec: MasterSpec, months: list[str]) -> list[dict]:
    """Outcomes of ``months`` from one query; only per-month rows reach the driver."""
    if not months:
        return []
    return month_outcomes(month_stats(feed, spec, months).collect(), spec, months)


class MasterReplay:
    """A master loaded month after month from the first month of the data."""

    def __init__(self, landing: Landing, spec: MasterSpec, months: list[str] | None = None,
                 process: str | None = None, stamp=month_stamp, feed: DataFrame | None = None):
        self.landing = landing
        self.spec = spec
        self.months = list(landing.months if months is None else months)
        self.process = process or f"load_{spec.name}s"
        self.stamp = stamp
        self.feed = master_feed(landing, spec) if feed is None else feed

    @cached_property
    def status_rows(self) -> list:
        """Per-month outcomes (bounded by the calendar) collected once."""
        return month_checks(self.feed, self.spec, self.months)

    def status(self) -> DataFrame:
        schema = "period string, rows bigint, failed_checks array<string>, warnings array<string>, ok boolean"
        rows = [(r["period"], r["rows"], r["failed_checks"], r["warnings"], r["ok"]) for r in self.status_rows]
        return self.landing.spark.createDataFrame(rows, schema)

    @cached_property
    def first_failure(self) -> str | None:
        for r in self.status_rows:
            if not r["ok"]:
                return r["period"]
        return None

    @cached_property
    def ok_months(self) -> list[str]:
        return [r["period"] for r in self.status_rows
                if self.first_failure is None or r["period"] < self.first_failure]

    @property
    def last_ok(self) -> str | None:
        return self.ok_months[-1] if self.ok_months else None

    def ok_through(self, period: str) -> list[str]:
        return [m for m in self.ok_months if m <= period]

    def flagged(self, through: str | None = None) -> DataFrame:
        """Feed rows of the loaded months with per-column change flags.

        ``_n`` numbers a key's deliveries; ``_prev_<c>`` is the value before;
        ``_changed_<c>`` is true when an existing key's value changed.
        """
        months = self.ok_months if through is None else self.ok_through(through)
        spec = self.spec
        w = Window.partitionBy(spec.key).orderBy("period")
        rows = accepted_rows(self.feed.where(F.col("period").isin(months)), spec)
        rows = rows.select("*", F.row_number().over(w).alias("_n"),
                           *[F.lag(c).over(w).alias(f"_prev_{c}") for c in spec.columns])
        return rows.withColumns({f"_changed_{c}": (F.col("_n") > 1) & ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
                                 for c in spec.columns})

    def excluded(self) -> DataFrame:
        """Feed rows of the loaded months that stayed out of the master, with the rule."""
        return excluded_rows(self.feed.where(F.col("period").isin(self.ok_months)), self.spec)

    def _tracking(self, change: Column, c: str) -> dict:
        out = {}
        if c in self.spec.old_value:
            out[f"{c}_old"] = change["old"]
        if c in self.spec.stamps:
            out[f"{c}_changed_at"] = F.when(change.isNotNull(), self.stamp(change["period"]))
            out[f"{c}_changed_by"] = F.when(change.isNotNull(), F.lit(self.process))
        return out

    def _unmapped(self) -> dict:
        return {c: (F.expr(self.spec.defaults[c]).cast("string") if c in self.spec.defaults
                    else F.lit(None).cast("string")) for c in self.spec.unmapped}

    def final(self, through: str | None = None) -> DataFrame:
        """The master after the last good month (or after ``through``).

        The master after the last good month is read by several later steps
        (foreign keys, classification, backups), so it is checkpointed once
        to the shared folder.
        """
        if through is None:
            if "_final" not in self.__dict__:
                from ledgerlake.session import shared_root
                shared_root(self.landing.spark)
                self.__dict__["_final"] = self._final(None).checkpoint(eager=True)
            return self.__dict__["_final"]
        return self._final(through)

    def _final(self, through: str | None) -> DataFrame:
        spec = self.spec
        rows = self.flagged(through)
        aggs = [F.max(F.struct("period", *spec.columns)).alias("_last"),
                F.min("period").alias("first_period")]
        aggs += [F.max(F.when(F.col(f"_changed_{c}"),
                              F.struct(F.col("period"), F.col(f"_prev_{c}").alias("old")))).alias(f"_chg_{c}")
                 for c in spec.columns]
        g = rows.groupBy(spec.key).agg(*aggs)
        cols = [F.col(spec.key)] + [F.col(f"_last.{c}").alias(c) for c in spec.columns]
        for c in spec.columns:
            cols += [v.alias(k) for k, v in self._tracking(F.col(f"_chg_{c}"), c).items()]
        cols += [v.alias(k) for k, v in self._unmapped().items()]
        cols += [F.col("_last.period").alias("last_delivered"), "first_period"]
        return g.select(*cols)

    def states(self, through: str | None = None) -> DataFrame:
        """The master as left after every good month: one row per (period, key)."""
        spec = self.spec
        months = self.ok_months if through is None else self.ok_through(through)
        if not months:
            return self.final(through).limit(0).withColumn("period", F.lit(None).cast("string"))
        rows = self.flagged(through)
        firsts = rows.groupBy(spec.key).agg(F.min("period").alias("_first"))
        spine = firsts.select(spec.key, F.explode(month_sequence(F.col("_first"), F.lit(months[-1]))).alias("period"))
        marked = rows.withColumn("_present", F.lit(True))
        j = spine.join(marked, [spec.key, "period"], "left")
        w = Window.partitionBy(spec.key).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
        cur = F.last(F.when(F.col("_present"), F.struct(*spec.columns)), ignorenulls=True).over(w)
        cols = [F.col("period"), F.col(spec.key)] + [cur[c].alias(c) for c in spec.columns]
        for c in spec.columns:
            chg = F.last(F.when(F.col(f"_changed_{c}"),
                                F.struct(F.col("period"), F.col(f"_prev_{c}").alias("old"))), ignorenulls=True).over(w)
            cols += [v.alias(k) for k, v in self._tracking(chg, c).items()]
        cols += [v.alias(k) for k, v in self._unmapped().items()]
        return j.select(*cols)

    def changes(self, columns=None) -> DataFrame:
        """Trace of inserts and changes: (key, column, period, old_value, new_value)."""
        spec = self.spec
        columns = list(columns or spec.columns)
        rows = self.flagged()
        items = F.array(*[F.when((F.col("_n") == 1) | F.col(f"_changed_{c}"),
                                 F.struct(F.lit(c).alias("column_name"),
                                          F.when(F.col("_n") > 1, F.col(f"_prev_{c}")).cast("string").alias("old_value"),
                                          F.col(c).cast("string").alias("new_value")))
                          for c in columns])
        return (rows.select(F.col(spec.key).alias("key_value"), "period",
                            F.explode(F.filter(items, lambda x: x.isNotNull())).alias("t"))
                .select("key_value", "t.column_name", "period", "t.old_value", "t.new_value"))

    def backups(self) -> DataFrame:
        """For every good month P, the master as it was before P's load (run_id = P)."""
        months = self.ok_months
        if len(months) < 2:
            return self.states().limit(0).withColumnRenamed("period", "run_id")
        prev = self.states(months[-2])
        return (prev.withColumn("run_id", F.date_format(F.add_months(F.to_date("period"), 1), "yyyy-MM-dd"))
                .drop("period"))


def default_months(landing: Landing, first: str | None = None, count: int | None = None) -> list[str]:
    months = landing.months
    if first is not None:
        first = add_months(first, 0)
        months = [add_months(first, i) for i in range(count)] if count is not None else [m for m in months if m >= first]
    elif count is not None:
        months = months[:count]
    return months


def replay(landing: Landing, name: str, months=None, process: str | None = None, stamp=month_stamp,
           spec: MasterSpec | None = None) -> MasterReplay:
    """The replay of a master over the data's months, shared within one landing.

    Replays with default settings are kept on the landing, so the jobs of one
    run that need the same master (as a parent for foreign keys, say) check its
    months only once.
    """
    if months is None and spec is None and stamp is month_stamp:
        key = ("replay", name, process)
        if key not in landing._extra:
            landing._extra[key] = MasterReplay(landing, SPECS[name], None, process, stamp)
        return landing._extra[key]
    return MasterReplay(landing, spec or SPECS[name], months, process, stamp)
