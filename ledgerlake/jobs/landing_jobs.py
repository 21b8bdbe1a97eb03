"""Jobs over the landing zone: files, parsing, amounts and the ledger-shaped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import landing
from ledgerlake.operators.mapping import map_columns as map_to_contract
from ledgerlake.operators.mapping import map_columns_auto as map_to_contract_by_name
from ledgerlake.plans import reports
from ledgerlake.plans.contracts import LEDGER_MONTH, TableContract
from ledgerlake.sources import catalogs, statements


def current_files(spark: SparkSession, folder: str) -> DataFrame:
    """Which delivery of each file path counts: latest arrival, then greatest id."""
    return landing(spark, folder).current


def scan_templated_paths(spark: SparkSession, folder: str, family: str = "b1", periods=None,
                         institutions=None) -> DataFrame:
    """Files of one statement family by path template, placeholders as columns."""
    land = landing(spark, folder)
    return statements.scan_templated_paths(land, family, periods if periods is not None else land.months,
                                           institutions)


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Balance-sheet and income-statement data lines split on tab into string fields."""
    return statements.scan_delimited(landing(spark, folder))


def scan_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """Product files read by character position into id and name."""
    return catalogs.product_feed(landing(spark, folder)).select("delivery_id", "line_no", "period",
                                                                "product_id", "name")


def scan_layout_by_date(spark: SparkSession, folder: str, layouts=None) -> DataFrame:
    """All four statement families parsed in one pass, each with its dated layout."""
    land = landing(spark, folder)
    kw = {} if layouts is None else {"layouts": layouts}
    return statements.scan_layout_by_date(land, **kw).drop("file_path")


def files_without_layout(spark: SparkSession, folder: str, layouts=None) -> DataFrame:
    """Current statement files whose month no declared layout of their family covers;
    their lines are not parsed, so they are reported instead."""
    land = landing(spark, folder)
    kw = {} if layouts is None else {"layouts": layouts}
    return statements.files_without_layout(land, **kw)


def scan_control_header(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement file's first line as a control record."""
    return statements.control_headers(landing(spark, folder)).select(
        "file_path", "delivery_id", "path_code", "header_code", "header_name")


def filter_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Statement data lines: not empty and not equal to their file's header."""
    return statements.data_lines(landing(spark, folder)).select("delivery_id", "line_no", "line")


def filter_digit_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Institution records picked out of each month's free-text roster."""
    return catalogs.roster_records(landing(spark, folder)).select(
        "delivery_id", "line_no", "period", "institution_id", "name")


def stamp_load_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Period, institution and origin of each parsed statement row, from its path."""
    return statements.stamp_load_keys(statements.scan_layout_by_date(landing(spark, folder)))


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every amount field of every statement data line as an exact amount in pesos."""
    return statements.normalize_amounts(statements.scan_layout_by_date(landing(spark, folder)))


def total_components(spark: SparkSession, folder: str) -> DataFrame:
    """The four currency components of b1 and r1 lines and their exact total."""
    return statements.total_components(landing(spark, folder))


def union_statements(spark: SparkSession, folder: str) -> DataFrame:
    """All statement families of every month as ledger-shaped rows tagged by origin."""
    return statements.union_statements(landing(spark, folder))


def distinct_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Chart lines collapsed to distinct (period, account_id, name), with their count."""
    chart = catalogs.chart_feed(landing(spark, folder))
    return chart.groupBy("period", "account_id", "name").agg(F.count(F.lit(1)).alias("count"))


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger-shaped rows mapped onto the ledger contract by an explicit mapping."""
    rows = statements.union_statements(landing(spark, folder))
    mapping = {c: c for c in LEDGER_MONTH.names}
    return map_to_contract(rows, LEDGER_MONTH, mapping)


# Ledger contract columns that the by-name mapping fills.
LEDGER_SHORT = TableContract(
    "ledger_short", (("period", "string"), ("institution_id", "string"), ("account_id", "string"),
                     ("origin", "string"), ("amount", "decimal(26,2)")),
    ("period", "institution_id", "account_id"))


def map_columns_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose columns arrive in mixed case, mapped by name ignoring case."""
    rows = statements.union_statements(landing(spark, folder))
    mixed = rows.select(*[F.col(c).alias(_mixed_case(c)) for c in rows.columns])
    return map_to_contract_by_name(mixed, LEDGER_SHORT)


def _mixed_case(name: str) -> str:
    return "_".join(p.upper() if i % 2 else p.capitalize() for i, p in enumerate(name.split("_")))


def join_roster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows of institutions on their month's roster."""
    land = landing(spark, folder)
    roster = catalogs.roster_records(land).select("period", "institution_id")
    files = statements.statement_files(land).join(roster, ["period", "institution_id"], "left_semi")
    return (statements.union_statements(land, files=files)
            .select("delivery_id", "line_no", "period", "institution_id", "account_id", "amount"))


def missing_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Expected statement files missing or empty, unlisted senders, months without roster."""
    return reports.missing_statement_files(landing(spark, folder))


def late_deliveries(spark: SparkSession, folder: str, deadline_days: int = 20) -> DataFrame:
    """Statement files per month and family received on time, late or re-sent."""
    return reports.late_deliveries(landing(spark, folder), deadline_days)


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger values that changed between consecutive deliveries of a statement file."""
    return reports.redelivery_changes(landing(spark, folder))


# Ledger totals as named SQL steps: the statement rows pass through, then two
# aggregating steps.
LEDGER_TOTAL_STAGES = (
    "rows",
    """SELECT period, institution_id, origin, count(*) AS rows,
              count_if(amount IS NULL) AS null_amounts,
              CAST(coalesce(sum(amount), 0) AS DECIMAL(26, 2)) AS amount
       FROM {rows} GROUP BY period, institution_id, origin""",
    """SELECT period, institution_id, origin, rows, null_amounts, amount,
              CAST(amount / 1000000 AS DECIMAL(26, 2)) AS amount_millions
       FROM {per_origin}""",
)


def ledger_totals_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, institution and origin: ledger rows, null amounts and the total,
    computed as a chain of named SQL steps over the statement rows."""
    from ledgerlake.operators.sql_stages import SqlStage, last_stage
    names = ("statement_rows", "per_origin", "totals")
    stages = [SqlStage(n, q) for n, q in zip(names, LEDGER_TOTAL_STAGES)]
    return last_stage(spark, stages, {"rows": statements.union_statements(landing(spark, folder))})
