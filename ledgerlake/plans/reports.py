"""Quality and monitoring reports over the landing zone and the ledger rows.

Each report is a DataFrame of violations or per-group results.  Row-level
checks are projections over the shared frames; per-group results are single
grouped aggregations; foreign keys are anti-joins against parents that are
at most one row per (month, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE
from ledgerlake.functions.periods import period_of
from ledgerlake.operators.quality import ERROR, WARNING, length_rules, tolerance_fired
from ledgerlake.plans.contracts import LEDGER_MONTH
from ledgerlake.plans.ledger import DEFAULT_FILE_BOUNDS, bounds_frame, within_bounds
from ledgerlake.plans.measures import two_periods
from ledgerlake.sources import catalogs
from ledgerlake.sources.landing import STATEMENT_FAMILIES, Landing
from ledgerlake.sources.statements import control_headers, data_lines, statement_files, union_statements

LEDGER_COLUMNS = LEDGER_MONTH.names
AMOUNT_COLUMNS = ("amount_local", "amount_indexed", "amount_fx_indexed", "amount_foreign", "amount")
# Default bounds of every amount: 9,999,999,999,999.99 millions, in pesos.
AMOUNT_LIMIT = "9999999999999990000.00"


# ---------------------------------------------------------------- files ----

def roster_institutions(landing: Landing, three_chars: bool = True) -> DataFrame:
    """(period, institution_id) of roster records (three-character codes by default)."""
    r = catalogs.roster_records(landing)
    if three_chars:
        r = r.where(F.length("institution_id") == 3)
    return r.select("period", "institution_id").distinct()


def missing_statement_files(landing: Landing) -> DataFrame:
    """Expected files that are missing or empty, unlisted senders, and months without roster."""
    roster = roster_institutions(landing)
    fams = F.array(*[F.lit(f) for f in STATEMENT_FAMILIES])
    expected = roster.select("period", "institution_id", F.explode(fams).alias("family"))
    files = statement_files(landing).select("delivery_id", "period", "institution_id",
                                            F.col("kind").alias("family"))
    have_data = data_lines(landing).select("delivery_id").distinct()
    files = files.join(have_data.withColumn("_data", F.lit(True)), "delivery_id", "left")
    exp = expected.join(files, ["period", "institution_id", "family"], "left")
    exp = exp.select("period", "institution_id", "family",
                     F.when(F.col("delivery_id").isNull(), "missing")
                     .when(F.col("_data").isNull(), "empty").alias("status")).where(F.col("status").isNotNull())
    roster_months = landing.current_of("roster").select("period").distinct()
    unlisted = (files.join(roster_months, "period", "left_semi")
                .join(roster, ["period", "institution_id"], "left_anti")
                .select("period", "institution_id", "family", F.lit("unlisted").alias("status")))
    spark = landing.spark
    cal = spark.createDataFrame([(m,) for m in landing.months], "period string")
    no_roster = (cal.join(roster_months, "period", "left_anti")
                 .select("period", F.lit(None).cast("string").alias("institution_id"),
                         F.lit(None).cast("string").alias("family"), F.lit("no_roster").alias("status")))
    return exp.unionByName(unlisted).unionByName(no_roster)


def file_row_counts(landing: Landing, counts: DataFrame | None = None) -> DataFrame:
    """Data lines per current statement file (0 for files without data lines)."""
    if counts is None:
        counts = data_lines(landing).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"))
    return (statement_files(landing).join(counts, "delivery_id", "left")
            .select("file_path", "delivery_id", "period", "institution_id", F.col("kind").alias("family"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def dq_row_count(landing: Landing, bounds: dict | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per expected or sent statement file of a roster institution: its data lines
    against the family's bounds (``counts``: data lines per delivery, if known)."""
    bounds = dict(DEFAULT_FILE_BOUNDS if bounds is None else bounds)
    roster = roster_institutions(landing)
    fams = F.array(*[F.lit(f) for f in STATEMENT_FAMILIES])
    expected = roster.select("period", "institution_id", F.explode(fams).alias("family"))
    counts = file_row_counts(landing, counts)
    sent = counts.join(roster, ["period", "institution_id"], "left_semi").select("period", "institution_id", "family")
    keys = expected.unionByName(sent).distinct()
    out = (keys.join(counts.select("period", "institution_id", "family", "rows"),
                     ["period", "institution_id", "family"], "left")
           .join(bounds_frame(landing.spark, bounds), "family", "left"))
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return out.select("period", "institution_id", "family", rows.alias("rows"), "min_rows", "max_rows",
                      within_bounds(rows).alias("passed"))


def dq_header_key(landing: Landing) -> DataFrame:
    h = control_headers(landing)
    return (h.where(~F.col("header_code").eqNullSafe(F.col("path_code")))
            .select("file_path", "period", "path_code", "header_code"))


def dq_header_row_count(landing: Landing, count_field: int = 2) -> DataFrame:
    """A row count stated in the header (field ``count_field``, zero-based) against
    the file's data lines; ``matches`` is null when the header states none."""
    h = control_headers(landing)
    parts = F.split(F.col("first_line"), "\t", -1)
    text = F.trim(F.get(parts, count_field))
    stated = F.when(text.rlike("^[0-9]{1,18}$"), text.try_cast("bigint"))
    counts = file_row_counts(landing).select("delivery_id", "rows")
    rows = F.coalesce("rows", F.lit(0).cast("bigint"))
    return (h.join(counts, "delivery_id", "left")
            .select("file_path", "period", stated.alias("stated_rows"), rows.alias("data_rows"),
                    (stated == rows).alias("matches")))


def dq_period_matches(landing: Landing) -> DataFrame:
    chart = catalogs.chart_feed(landing)
    agg = chart.groupBy("file_path", "period").agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.min("month").alias("min_month"), F.max("month").alias("max_month"))
    files = landing.current_of("chart").select("file_path", "period")
    out = files.join(agg, ["file_path", "period"], "left")
    d = F.to_date("period")
    passed = F.coalesce((F.col("min_year") == F.year(d)) & (F.col("max_year") == F.year(d))
                        & (F.col("min_month") == F.month(d)) & (F.col("max_month") == F.month(d)), F.lit(False))
    return out.select("file_path", "period", "min_year", "max_year", "min_month", "max_month", passed.alias("passed"))


def dq_single_partition(landing: Landing) -> DataFrame:
    rows = union_statements(landing)
    per = rows.groupBy("delivery_id").agg(F.count_distinct("period").alias("periods"))
    st = (statement_files(landing).join(per, "delivery_id", "left")
          .select(F.lit("statement").alias("source"), "file_path",
                  F.coalesce("periods", F.lit(0)).cast("bigint").alias("periods")))
    chart = catalogs.chart_feed(landing)
    valid = F.col("month").between(1, 12)
    cper = (chart.select("delivery_id", F.when(valid, period_of(F.col("year"), F.col("month"))).alias("p"))
            .groupBy("delivery_id").agg(F.count_distinct("p").alias("periods")))
    ch = (landing.current_of("chart").join(cper, "delivery_id", "left")
          .select(F.lit("chart").alias("source"), "file_path",
                  F.coalesce("periods", F.lit(0)).cast("bigint").alias("periods")))
    return st.unionByName(ch).withColumn("passed", F.col("periods") == 1)


# --------------------------------------------------------------- ledger ----

def with_file_path(landing: Landing, rows: DataFrame) -> DataFrame:
    paths = statement_files(landing).select("delivery_id", "file_path")
    return rows.join(paths, "delivery_id")


def dq_not_null(landing: Landing) -> DataFrame:
    rows = with_file_path(landing, union_statements(landing))
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in LEDGER_COLUMNS]
    g = rows.groupBy("file_path").agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in LEDGER_COLUMNS])
    return g.select("file_path", F.inline(items)).where(F.col("nulls") > 0)


def dq_numeric_range(landing: Landing, bounds: dict | None = None) -> DataFrame:
    lo_default, hi_default = "-" + AMOUNT_LIMIT, AMOUNT_LIMIT
    bounds = bounds or {}
    rows = union_statements(landing)
    items = []
    for c in AMOUNT_COLUMNS:
        lo, hi = bounds.get(c, (lo_default, hi_default))
        v = F.col(c)
        outside = (v < F.lit(lo).cast("decimal(38,2)")) | (v > F.lit(hi).cast("decimal(38,2)"))
        items.append(F.when(F.coalesce(outside, F.lit(False)),
                            F.struct(F.lit(c).alias("column_name"), v.alias("value"))))
    return (rows.select("delivery_id", "line_no", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v"))
            .select("delivery_id", "line_no", "v.column_name", "v.value"))


def dq_regex(landing: Landing) -> DataFrame:
    roster = catalogs.roster_records(landing)
    r = (roster.where(F.col("institution_id").isNotNull() & ~F.col("institution_id").rlike(r"^[0-9]{3}$"))
         .select(F.lit("roster").alias("source"), "delivery_id", "line_no",
                 F.lit("institution_id").alias("column_name"), F.col("institution_id").alias("value")))
    led = union_statements(landing)
    lg = (led.where(F.col("account_id").isNotNull() & ~F.col("account_id").rlike(r"^[0-9]{7}$"))
          .select(F.lit("ledger").alias("source"), "delivery_id", "line_no",
                  F.lit("account_id").alias("column_name"), F.col("account_id").alias("value")))
    return r.unionByName(lg)


def dq_primary_key(landing: Landing) -> DataFrame:
    rows = union_statements(landing)
    keys = ("period", "institution_id", "account_id")
    g = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    bad_part = F.lit(False)
    for k in keys:
        bad_part = bad_part | F.col(k).isNull() | (F.col(k) == "")
    return g.where((F.col("rows") > 1) | bad_part)


def composite_parents(landing: Landing):
    """Same-month parents: roster records and chart lines (distinct)."""
    inst = catalogs.roster_records(landing).select("period", "institution_id").distinct()
    acc = catalogs.chart_feed(landing).select("period", "account_id").distinct()
    return inst, acc


def dq_foreign_key_composite(landing: Landing, rows: DataFrame | None = None) -> DataFrame:
    rows = union_statements(landing) if rows is None else rows
    inst, acc = composite_parents(landing)
    unlisted = statement_files(landing).join(inst, ["period", "institution_id"], "left_anti").select("delivery_id")
    a = (rows.join(landing.per_file(unlisted), "delivery_id", "left_semi")
         .select("delivery_id", "line_no", "period", F.lit("institution_month").alias("relationship"),
                 F.col("institution_id").alias("value")))
    b = (rows.join(acc, ["period", "account_id"], "left_anti")
         .select("delivery_id", "line_no", "period", F.lit("account_month").alias("relationship"),
                 F.col("account_id").alias("value")))
    return a.unionByName(b)


def with_parent_flags(landing: Landing, rows: DataFrame) -> DataFrame:
    """Ledger rows with ``_in_roster`` and ``_in_chart`` flags (null when the same
    month's roster or chart lacks the row's institution or account).  Whether an
    institution is on the roster is decided once per file."""
    inst, acc = composite_parents(landing)
    listed = (statement_files(landing).join(inst, ["period", "institution_id"], "left_semi")
              .select("delivery_id", F.lit(True).alias("_in_roster")))
    return (rows.join(landing.per_file(listed), "delivery_id", "left")
            .join(acc.withColumn("_in_chart", F.lit(True)), ["period", "account_id"], "left"))


def calendar(landing: Landing) -> DataFrame:
    """The calendar months of the data (column period), with or without rows."""
    return landing.spark.createDataFrame([(m,) for m in landing.months], "period string")


def dq_tolerance(landing: Landing, max_rows: int = 10, max_fraction: float = 0.01) -> DataFrame:
    """Per month and same-month relationship: failing rows, all rows, and whether
    the failures exceed the tolerance; one pass over the ledger rows."""
    flagged = with_parent_flags(landing, union_statements(landing))
    per = flagged.groupBy("period").agg(F.count(F.lit(1)).alias("total"),
                                        F.count_if(F.col("_in_roster").isNull()).alias("_f_inst"),
                                        F.count_if(F.col("_in_chart").isNull()).alias("_f_acc"))
    items = F.array(F.struct(F.lit("institution_month").alias("rule"), F.col("_f_inst").alias("failed")),
                    F.struct(F.lit("account_month").alias("rule"), F.col("_f_acc").alias("failed")))
    per = calendar(landing).join(per, "period", "left").fillna(0, ["total", "_f_inst", "_f_acc"])
    out = per.select("period", "total", F.inline(items))
    failed = F.col("failed").cast("bigint")
    return out.select("period", "rule", failed.alias("failed"), "total",
                      tolerance_fired(failed, F.col("total"), max_rows, max_fraction).alias("fired"))


def ledger_key_counts(rows: DataFrame) -> DataFrame:
    """Rows per (period, institution, account, delivery), combined map-side.

    Repeated keys, monthly totals and per-file row counts are all roll-ups of
    this one frame, so they share one read of the ledger rows.
    """
    return rows.groupBy("period", "institution_id", "account_id", "delivery_id").agg(F.count(F.lit(1)).alias("n"))


def error_detail_rows(landing: Landing, rows: DataFrame | None = None,
                      key_counts: DataFrame | None = None) -> DataFrame:
    """One row per (ledger row, failed rule) of the ledger's row rules.

    The rows are read once: same-month parents become flags by left joins,
    and keys used by more than one row come from a map-side combined count
    joined back (never a window, so a key holding many rows is not sent to
    one task).
    """
    rows = union_statements(landing) if rows is None else rows
    rows = rows.select("delivery_id", "line_no", *LEDGER_COLUMNS)
    keys = ["period", "institution_id", "account_id"]
    flagged = with_parent_flags(landing, rows)
    key_counts = ledger_key_counts(rows) if key_counts is None else key_counts
    repeated = (key_counts.groupBy(*keys).agg(F.sum("n").alias("_n")).where(F.col("_n") > 1)
                .select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.lit(True).alias("_repeated")))
    flagged = (flagged.join(repeated, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys], "left")
               .drop(*[f"_r_{k}" for k in keys]))
    bad_part = F.lit(False)
    for k in keys:
        bad_part = bad_part | F.col(k).isNull() | (F.col(k) == "")
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in LEDGER_COLUMNS]
    rules.append(F.when(F.col("account_id").isNotNull() & ~F.col("account_id").rlike(r"^[0-9]{7}$"),
                        F.lit("regex:account_id")))
    rules.append(F.when(F.col("_repeated").isNotNull() | bad_part, F.lit("primary_key")))
    rules.append(F.when(F.col("_in_roster").isNull(), F.lit("foreign_key:institution_month")))
    rules.append(F.when(F.col("_in_chart").isNull(), F.lit("foreign_key:account_month")))
    return (flagged.select("delivery_id", "line_no", "period", "institution_id", "account_id", "amount",
                           F.explode(F.filter(F.array(*rules), lambda x: x.isNotNull())).alias("rule"))
            .select("delivery_id", "line_no", "rule", "period", "institution_id", "account_id", "amount"))


RULE_META = {
    "primary_key": ("period, institution and account identify one ledger row", "PK-001", ERROR),
    "regex:account_id": ("account_id is seven digits", "RX-001", ERROR),
    "foreign_key:institution_month": ("institution is on the month's roster", "FK-001", ERROR),
    "foreign_key:account_month": ("account is on the month's chart of accounts", "FK-002", ERROR),
    "row_count": ("statement file data lines within the family's bounds", "RC-001", ERROR),
    "header_key": ("header code equals the institution code of the file name", "HK-001", ERROR),
}
for _c in LEDGER_COLUMNS:
    RULE_META[f"not_null:{_c}"] = (f"{_c} is not null", f"NN-{LEDGER_COLUMNS.index(_c) + 1:03d}", ERROR)


def dq_results(landing: Landing) -> DataFrame:
    """Per month and rule: failing rows or files, rows or files checked, is_error.

    The ledger rows are read twice: once for the row-level rule flags and once
    for the key counts, from which repeated keys, monthly totals and per-file
    row counts are all rolled up.
    """
    rows = union_statements(landing)
    key_counts = ledger_key_counts(rows)
    details = error_detail_rows(landing, rows, key_counts)
    failed = details.groupBy("period", "rule").agg(F.count(F.lit(1)).alias("failed"))
    totals = key_counts.groupBy("period").agg(F.sum("n").alias("total"))
    file_counts = key_counts.groupBy("delivery_id").agg(F.sum("n").alias("rows"))
    spark = landing.spark
    meta = spark.createDataFrame([(r, *RULE_META[r]) for r in RULE_META],
                                 "rule string, description string, error_code string, severity string")
    rc = dq_row_count(landing, counts=file_counts)
    rc_res = rc.groupBy("period").agg(F.count_if(~F.col("passed")).alias("failed"),
                                      F.count(F.lit(1)).alias("total")).withColumn("rule", F.lit("row_count"))
    h = control_headers(landing)
    hk = h.groupBy("period").agg(F.count_if(~F.col("header_code").eqNullSafe(F.col("path_code"))).alias("failed"),
                                 F.count(F.lit(1)).alias("total")).withColumn("rule", F.lit("header_key"))
    # Every month has a row for every rule, also a month without ledger rows or files.
    grid = (calendar(landing).select("period", F.explode(F.array(*[F.lit(r) for r in RULE_META])).alias("rule"))
            .join(F.broadcast(meta), "rule"))
    checked = (failed.withColumn("total", F.lit(None).cast("bigint")).unionByName(rc_res).unionByName(hk)
               .withColumnRenamed("total", "_checked"))
    out = (grid.join(checked, ["period", "rule"], "left").join(totals, "period", "left")
           .withColumn("total", F.coalesce("_checked", F.when(~F.col("rule").isin("row_count", "header_key"), F.col("total")), F.lit(0))))
    failed_c = F.coalesce("failed", F.lit(0)).cast("bigint")
    return out.select("period", "rule", "description", "error_code", failed_c.alias("failed"),
                      F.col("total").cast("bigint").alias("total"),
                      ((F.col("severity") == ERROR) & (failed_c > 0)).alias("is_error"))


def dq_aggregate_rule(landing: Landing) -> DataFrame:
    months = landing.months[1:]
    spark = landing.spark
    if not months:
        return spark.createDataFrame([], "period string, rule string, value decimal(26,2), passed boolean")
    pairs = two_periods(union_statements(landing, periods=None), months)
    sums = pairs.groupBy("period").agg(F.sum("amount_cur").try_cast(AMOUNT_TYPE).alias("cur"),
                                       F.sum("amount_prev").try_cast(AMOUNT_TYPE).alias("prev"))
    cal = spark.createDataFrame([(m,) for m in months], "period string")
    s = cal.join(sums, "period", "left")
    items = F.array(F.struct(F.lit("cur_positive").alias("rule"), F.col("cur").alias("value")),
                    F.struct(F.lit("prev_positive").alias("rule"), F.col("prev").alias("value")))
    return (s.select("period", F.inline(items))
            .withColumn("passed", F.coalesce(F.col("value") > 0, F.lit(False))))


# -------------------------------------------------------------- masters ----

def dq_unique(landing: Landing) -> DataFrame:
    r = catalogs.roster_records(landing).where(F.col("name").isNotNull())
    return (r.groupBy("period", "name").agg(F.count_distinct("institution_id").alias("codes"))
            .where(F.col("codes") >= 2))


def dq_length(landing: Landing) -> DataFrame:
    sources = (("roster", catalogs.roster_records(landing), (("institution_id", 3, 3), ("name", 5, 100))),
               ("chart", catalogs.chart_feed(landing), (("account_id", 7, 7), ("name", 5, 100))),
               ("product", catalogs.product_feed(landing), (("product_id", 2, 10), ("name", 5, 100))))
    out = None
    for source, df, specs in sources:
        items = []
        for col, lo, hi in specs:
            for rule in length_rules(col, lo, hi):
                items.append(F.when(rule.fails(), F.struct(F.lit(rule.name).alias("rule"),
                                                           F.col(col).alias("value"),
                                                           F.length(col).alias("length"))))
        part = (df.select(F.lit(source).alias("source"), "delivery_id", "line_no",
                          F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("f"))
                .select("source", "delivery_id", "line_no", "f.rule", "f.value", "f.length"))
        out = part if out is None else out.unionByName(part)
    return out


def dq_row_rule(landing: Landing) -> DataFrame:
    chart = catalogs.chart_feed(landing)
    holds = F.coalesce(F.length("name") <= 10, F.lit(False))
    return chart.where(~holds).select("delivery_id", "line_no", "account_id", "name",
                                      F.lit(1).alias("error_code"), F.lit(WARNING).alias("severity"))


def dq_datetime_range(landing: Landing, start_days: int = 0, end_days: int = 30) -> DataFrame:
    d = landing.deliveries.where(F.col("kind").isNotNull() & F.col("period").isNotNull())
    base = F.add_months(F.to_date("period"), 1)
    start, end = F.date_add(base, start_days), F.date_add(base, end_days)

    def ts(day):
        return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))

    early = F.col("received_at") < ts(start)
    late = F.col("received_at") > ts(end)
    return d.where(early | late).select("delivery_id", "file_path", "period", "received_at", early.alias("early"))


def dq_new_record_cap(landing: Landing, cap: int = 50, share: float = 0.10, accounts=None) -> DataFrame:
    from ledgerlake.plans.masters import replay
    from ledgerlake.plans.snapshots import master_as_of
    months = landing.months[1:]
    spark = landing.spark
    if not months:
        return spark.createDataFrame([], "period string, new_records bigint, existing bigint, fired boolean")
    acc = accounts or replay(landing, "account")
    prev_map = spark.createDataFrame([(m, shift) for m, shift in zip(months, landing.months[:-1])],
                                     "period string, prev string")
    before = master_as_of(acc, landing.months[:-1]).withColumnRenamed("period", "prev")
    before = prev_map.join(before, "prev").select("period", "account_id")
    existing = before.groupBy("period").agg(F.count(F.lit(1)).alias("existing"))
    feed = catalogs.chart_feed(landing).where(F.col("period").isin(months) & F.col("account_id").isNotNull())
    new = (feed.select("period", "account_id").distinct().join(before, ["period", "account_id"], "left_anti")
           .groupBy("period").agg(F.count(F.lit(1)).alias("new_records")))
    cal = spark.createDataFrame([(m,) for m in months], "period string")
    out = cal.join(new, "period", "left").join(existing, "period", "left")
    n = F.coalesce("new_records", F.lit(0)).cast("bigint")
    e = F.coalesce("existing", F.lit(0)).cast("bigint")
    fired = (n > cap) | ((e > 0) & (n > F.lit(share) * e))
    return out.select("period", n.alias("new_records"), e.alias("existing"), fired.alias("fired"))


# -------------------------------------------------------- classification ----

def classification_checked(landing: Landing, classification=None) -> DataFrame:
    from ledgerlake.plans.classification import Classification
    c = classification or Classification(landing)
    return c.checked()


def dq_foreign_key(landing: Landing, classification=None) -> DataFrame:
    from ledgerlake.plans.classification import RELATIONSHIPS
    checked = classification_checked(landing, classification)
    sev = {rel: s for rel, _, s in RELATIONSHIPS}
    col = {rel: c for rel, c, _ in RELATIONSHIPS}
    items = F.array(*[F.when(~F.col(f"_has_{rel}"), F.struct(F.lit(rel).alias("relationship"),
                                                             F.col(col[rel]).alias("value"),
                                                             F.lit(sev[rel]).alias("severity")))
                      for rel in sev])
    return (checked.select("delivery_id", "line_no", F.explode(F.filter(items, lambda x: x.isNotNull())).alias("f"))
            .select("delivery_id", "line_no", "f.relationship", "f.value", "f.severity"))


def dq_severity_routing(landing: Landing, classification=None) -> DataFrame:
    checked = classification_checked(landing, classification)
    files = checked.groupBy("delivery_id").agg(F.bool_or("has_error").alias("file_error"))
    return checked.join(landing.per_file(files), "delivery_id").select(
        "delivery_id", "line_no", "failed", "status", "file_error")


# ----------------------------------------------------------- monitoring ----

def late_deliveries(landing: Landing, deadline_days: int = 20) -> DataFrame:
    d = landing.deliveries.where(F.col("kind").isin(list(STATEMENT_FAMILIES)))
    deadline_day = F.date_add(F.add_months(F.to_date("period"), 1), deadline_days)
    deadline = F.make_timestamp(F.year(deadline_day), F.month(deadline_day), F.dayofmonth(deadline_day),
                                F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    per_path = d.groupBy("file_path", "period", F.col("kind").alias("family")).agg(
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("deliveries"))
    on_time = F.col("first_received") <= deadline
    return per_path.groupBy("period", "family").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(~on_time).alias("late"),
        F.count_if(F.col("deliveries") > 1).alias("resent"),
        F.max("last_received").alias("last_received"))


def redelivery_changes(landing: Landing) -> DataFrame:
    """Account-level differences between consecutive deliveries of a statement path."""
    d = landing.deliveries.where(F.col("kind").isin(list(STATEMENT_FAMILIES)))
    multi = d.groupBy("file_path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("file_path")
    deliveries = d.join(multi, "file_path", "left_semi")
    w = Window.partitionBy("file_path").orderBy("received_at", "delivery_id")
    ordered = deliveries.select("file_path", "delivery_id", "period", "institution_id", "kind",
                                F.lag("delivery_id").over(w).alias("prev_delivery"))
    rows = union_statements(landing, files=deliveries)
    sums = rows.groupBy("delivery_id", "account_id").agg(
        F.sum("amount").try_cast(AMOUNT_TYPE).alias("amount"), F.count(F.lit(1)).alias("_n"))
    pairs = ordered.where(F.col("prev_delivery").isNotNull()).select("file_path", "delivery_id", "prev_delivery")
    new = pairs.join(sums, "delivery_id").select("file_path", "delivery_id", "account_id",
                                                 F.col("amount").alias("new_amount"), F.lit(True).alias("_in_new"))
    old = (pairs.join(sums.withColumnRenamed("delivery_id", "prev_delivery"), "prev_delivery")
           .select("file_path", "delivery_id", "account_id", F.col("amount").alias("old_amount"),
                   F.lit(True).alias("_in_old")))
    j = new.join(old, ["file_path", "delivery_id", "account_id"], "full_outer")
    change = (F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "removed")
              .when(~F.col("old_amount").eqNullSafe(F.col("new_amount")), "changed"))
    return (j.select("file_path", "delivery_id", "account_id",
                     F.when(F.col("_in_old").isNotNull(), F.col("old_amount")).alias("old_amount"),
                     F.when(F.col("_in_new").isNotNull(), F.col("new_amount")).alias("new_amount"),
                     change.alias("change"))
            .where(F.col("change").isNotNull()))
