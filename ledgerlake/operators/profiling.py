"""Column and table profiles: one aggregation for all columns of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_column(df: DataFrame, column: str, group_cols=()) -> DataFrame:
    """Rows, nulls, distinct non-null values, minimum and maximum of one column."""
    c = F.col(column)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).alias("nulls"),
        F.count_distinct(c).alias("distinct_values"),
        F.min(c).alias("min_value"),
        F.max(c).alias("max_value"))


def profile_table(df: DataFrame, columns=None, group_cols=()) -> DataFrame:
    """One row per group and column of string columns: rows, nulls, distinct values,
    minimum and maximum (code-point order) and minimum and maximum length.

    All columns are profiled by one aggregation; the per-column results are
    turned into rows with ``inline`` (no second scan).
    """
    columns = [c for c in (columns or df.columns) if c not in group_cols]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(columns):
        c = F.col(name).cast("string")
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.count_distinct(c).alias(f"_d{i}"),
                 F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"),
                 F.min(F.length(c)).alias(f"_ll{i}"), F.max(F.length(c)).alias(f"_lh{i}")]
    g = df.groupBy(*group_cols).agg(*aggs)
    items = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col("_rows").alias("rows"),
                               F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("distinct_values"),
                               F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"),
                               F.col(f"_ll{i}").alias("min_length"), F.col(f"_lh{i}").alias("max_length"))
                      for i, name in enumerate(columns)])
    return g.select(*group_cols, F.inline(items))


def profile_approx(df: DataFrame, group_cols, distinct_col: str, amount_col: str,
                   rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Exact row and null counts; approximate distinct count (HyperLogLog++,
    relative error ``rsd``) and 0.5 / 0.99 quantiles (Greenwald-Khanna with
    rank error 1 / ``accuracy``) per group, all mergeable partial aggregates."""
    amt = F.col(amount_col)
    q = F.percentile_approx(amt, [0.5, 0.99], accuracy)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(amt.isNull()).alias("nulls"),
        F.approx_count_distinct(distinct_col, rsd).alias("distinct_accounts"),
        q.alias("_q")).select(*group_cols, "rows", "nulls", "distinct_accounts",
                              F.col("_q")[0].alias("p50_amount"), F.col("_q")[1].alias("p99_amount"))
