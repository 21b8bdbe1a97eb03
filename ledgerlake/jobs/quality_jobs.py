"""Data-quality and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE
from ledgerlake.jobs.common import landing
from ledgerlake.operators.profiling import profile_approx
from ledgerlake.plans import reports
from ledgerlake.session import new_workspace
from ledgerlake.sources.statements import union_statements


def dq_row_count(spark: SparkSession, folder: str, file_bounds: dict | None = None) -> DataFrame:
    """Data lines of each expected or sent statement file against its family's bounds (fewest, most; None: no bound)."""
    return reports.dq_row_count(landing(spark, folder), file_bounds)


def dq_header_key(spark: SparkSession, folder: str) -> DataFrame:
    """Statement files whose header code differs from the code in their name."""
    return reports.dq_header_key(landing(spark, folder))


def dq_header_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """A row count stated in each file's header against the file's data lines."""
    return reports.dq_header_row_count(landing(spark, folder))


def dq_period_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each chart file's year and month columns hold exactly its month."""
    return reports.dq_period_matches(landing(spark, folder))


def dq_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger keys that are null, empty or identify more than one row."""
    return reports.dq_primary_key(landing(spark, folder))


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Institution names used by several codes in one month's roster."""
    return reports.dq_unique(landing(spark, folder))


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per ledger column and statement file."""
    return reports.dq_not_null(landing(spark, folder))


def dq_length(spark: SparkSession, folder: str) -> DataFrame:
    """Code and name length violations of the roster, chart and product feeds."""
    return reports.dq_length(landing(spark, folder))


def dq_numeric_range(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger amounts outside their declared bounds."""
    return reports.dq_numeric_range(landing(spark, folder))


def dq_datetime_range(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries received outside their month's allowed window."""
    return reports.dq_datetime_range(landing(spark, folder))


def dq_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Institution and account codes not matching their pattern."""
    return reports.dq_regex(landing(spark, folder))


def dq_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Classification rows with an unknown product, business line or account."""
    return reports.dq_foreign_key(landing(spark, folder))


def dq_foreign_key_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose institution or account is not in that month's roster or chart."""
    return reports.dq_foreign_key_composite(landing(spark, folder))


def dq_row_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Chart lines failing the account-name length warning rule."""
    return reports.dq_row_rule(landing(spark, folder))


def dq_aggregate_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-total rules over each month's two-period input."""
    return reports.dq_aggregate_rule(landing(spark, folder))


def dq_severity_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Classification rows routed to accepted or quarantined by rule severity."""
    return reports.dq_severity_routing(landing(spark, folder))


def dq_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and relationship, whether failures exceed the tolerance."""
    return reports.dq_tolerance(landing(spark, folder))


def dq_new_record_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, whether the chart adds more new accounts than allowed."""
    return reports.dq_new_record_cap(landing(spark, folder))


def dq_single_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each statement and chart file holds exactly one period."""
    return reports.dq_single_partition(landing(spark, folder))


def dq_error_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row that failed a rule, once per rule, appended to a side table."""
    out = reports.error_detail_rows(landing(spark, folder))
    path = f"{new_workspace(spark, 'dq_error_details')}/rule_violations"
    out.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def dq_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger rule's outcome per month, saved to a side table."""
    out = reports.dq_results(landing(spark, folder))
    path = f"{new_workspace(spark, 'dq_results')}/rule_results"
    out.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def profile_column(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger amount per month and origin: rows, nulls, distinct values, min, max."""
    rows = union_statements(landing(spark, folder))
    a = F.col("amount")
    return rows.groupBy("period", "origin").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(a.isNull()).alias("nulls"),
        F.count_distinct(a).alias("distinct_values"),
        F.min(a).cast(AMOUNT_TYPE).alias("min_amount"), F.max(a).cast(AMOUNT_TYPE).alias("max_amount"))


def profile_table_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger per institution and month: exact counts, approximate distinct accounts
    and amount quantiles."""
    rows = union_statements(landing(spark, folder))
    out = profile_approx(rows, ["period", "institution_id"], "account_id", "amount")
    return out.withColumns({"p50_amount": F.col("p50_amount").cast(AMOUNT_TYPE),
                            "p99_amount": F.col("p99_amount").cast(AMOUNT_TYPE)})
