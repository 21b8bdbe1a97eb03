"""Data-quality rules: declared once, evaluated in one pass, reported per group.

A rule is a condition that must hold.  Row rules are evaluated together as
one array of failed rule names per row (a single projection, no extra scan);
per-group results are conditional counts in one aggregation with map-side
partial aggregation.  Only rule-sized summaries ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "ERROR"
WARNING = "WARNING"
WARNING_EXCLUDE = "WARNING_EXCLUDE"
SEVERITIES = (ERROR, WARNING, WARNING_EXCLUDE)


@dataclass(frozen=True)
class Rule:
    """A condition every row must satisfy.

    ``condition`` is SQL text or a Column.  A row fails when the condition is
    false, or null unless ``null_passes`` (bounds and patterns leave nulls to
    the not-null rule).
    """

    name: str
    condition: object
    severity: str = ERROR
    error_code: str | None = None
    description: str = ""
    null_passes: bool = False

    def __post_init__(self):
        if self.severity not in SEVERITIES:
            raise ValueError(f"rule {self.name}: unknown severity {self.severity}")

    def holds(self) -> Column:
        cond = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
        return F.coalesce(cond, F.lit(self.null_passes))

    def fails(self) -> Column:
        return ~self.holds()


def not_null(column: str, **kw) -> Rule:
    return Rule(f"{column}_not_null", f"`{column}` IS NOT NULL", description=f"{column} is not null", **kw)


def length_rules(column: str, lo: int | None, hi: int | None, severity: str = ERROR,
                 codes: tuple = (None, None)) -> list[Rule]:
    """Inclusive character-length bounds, one rule (and code) per bound; nulls pass."""
    out = []
    if lo is not None:
        out.append(Rule(f"{column}_min", f"char_length(`{column}`) >= {lo}", severity, codes[0],
                        f"length of {column} at least {lo}", null_passes=True))
    if hi is not None:
        out.append(Rule(f"{column}_max", f"char_length(`{column}`) <= {hi}", severity, codes[1],
                        f"length of {column} at most {hi}", null_passes=True))
    return out


def regex_rule(column: str, pattern: str, name: str | None = None, **kw) -> Rule:
    """Values match ``pattern`` somewhere (unanchored, as ``rlike``); nulls pass."""
    escaped = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return Rule(name or f"{column}_pattern", f"`{column}` RLIKE '{escaped}'",
                description=f"{column} matches {pattern}", null_passes=True, **kw)


def range_rule(column: str, lo=None, hi=None, cast: str | None = None, name: str | None = None, **kw) -> Rule:
    """Inclusive bounds on a numeric, date or timestamp column; nulls pass."""
    def bound(v):
        text = f"'{v}'" if isinstance(v, str) else repr(v)
        return f"CAST({text} AS {cast})" if cast else text

    parts = []
    if lo is not None:
        parts.append(f"`{column}` >= {bound(lo)}")
    if hi is not None:
        parts.append(f"`{column}` <= {bound(hi)}")
    cond = " AND ".join(parts) or "TRUE"
    return Rule(name or f"{column}_range", cond, description=f"{column} within [{lo}, {hi}]",
                null_passes=True, **kw)


def failed_rule_names(rules) -> Column:
    """Array of the names of the rules a row fails (empty if none)."""
    if not rules:
        return F.array().cast("array<string>")
    flags = F.array(*[F.when(r.fails(), F.lit(r.name)) for r in rules])
    return F.filter(flags, lambda x: x.isNotNull())


def with_failed_rules(df: DataFrame, rules, column: str = "failed_rules") -> DataFrame:
    return df.withColumn(column, failed_rule_names(rules))


def rule_failure_counts(df: DataFrame, rules, group_cols=()) -> DataFrame:
    """Per group: ``total`` rows and one ``failed_<rule>`` count per rule."""
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(r.fails()).alias(f"failed_{r.name}") for r in rules]
    return df.groupBy(*group_cols).agg(*aggs)


def rule_results(df: DataFrame, rules, group_cols=()) -> DataFrame:
    """One row per group and rule: failed and total counts, severity, code, is_error."""
    counts = rule_failure_counts(df, rules, group_cols)
    meta = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.description).alias("description"),
                              F.lit(r.error_code).cast("string").alias("error_code"),
                              F.lit(r.severity).alias("severity"),
                              F.col(f"failed_{r.name}").alias("failed")) for r in rules])
    out = counts.select(*group_cols, "total", F.inline(meta))
    return out.withColumn("is_error", (F.col("severity") == ERROR) & (F.col("failed") > 0))


def split_by_severity(df: DataFrame, rules, failed_col: str = "failed_rules") -> DataFrame:
    """Route each row: 'quarantined' if it fails a WARNING_EXCLUDE rule, else 'accepted'.

    Adds ``failed_rules`` (sorted), ``status`` and ``has_error`` (some ERROR
    rule failed on the row).
    """
    excl = [r.name for r in rules if r.severity == WARNING_EXCLUDE]
    errs = [r.name for r in rules if r.severity == ERROR]
    out = df.withColumn(failed_col, F.array_sort(failed_rule_names(rules)))

    def any_of(names):
        if not names:
            return F.lit(False)
        return F.exists(F.col(failed_col), lambda x: x.isin(names))

    return out.withColumns({"status": F.when(any_of(excl), "quarantined").otherwise("accepted"),
                            "has_error": any_of(errs)})


def tolerance_fired(failed: Column, total: Column, max_rows: int, max_fraction: float) -> Column:
    """A rule fires when failures exceed the allowed rows or the allowed fraction."""
    return (failed > F.lit(max_rows)) | (failed > F.lit(max_fraction) * total)


def repeated_keys(df: DataFrame, key_cols, group_cols=()) -> DataFrame:
    """Key values occurring on more than one row (per group), with their row count."""
    cols = list(group_cols) + [c for c in key_cols if c not in group_cols]
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def count_between(rows: Column, lo: int | None, hi: int | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (rows >= lo)
    if hi is not None:
        cond = cond & (rows <= hi)
    return cond


def foreign_key_violations(child: DataFrame, parent: DataFrame, on, nulls_allowed: bool = True) -> DataFrame:
    """Child rows whose key is absent from the parent (a null part never fails
    when ``nulls_allowed``)."""
    on = [on] if isinstance(on, str) else list(on)
    rows = child
    if nulls_allowed:
        cond = F.lit(True)
        for c in on:
            cond = cond & F.col(c).isNotNull()
        rows = child.where(cond)
    return rows.join(parent.select(*on), on, "left_anti")


def collect_period_stats(*frames) -> dict:
    """Collect per-period statistics from several small aggregates in one job.

    Each frame has a ``period`` column and numeric (or boolean) statistics;
    they are turned into (period, stat, value) rows, unioned and collected,
    so only one row per period and statistic reaches the driver.  Returns
    {period: {stat: value}}.
    """
    parts = None
    for df in frames:
        stats = [c for c in df.columns if c != "period"]
        items = F.array(*[F.struct(F.lit(c).alias("stat"), F.col(c).cast("bigint").alias("value")) for c in stats])
        part = df.select("period", F.inline(items))
        parts = part if parts is None else parts.unionByName(part)
    out: dict = {}
    if parts is None:
        return out
    for r in parts.collect():
        out.setdefault(r["period"], {})[r["stat"]] = r["value"]
    return out
