"""Ledger loads under rules that the caller declares, and the balance of assets and liabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE, sum_amount
from ledgerlake.operators.quality import ERROR, WARNING, WARNING_EXCLUDE, Rule, with_failed_rules
from ledgerlake.plans.contracts import LEDGER_MONTH
from ledgerlake.sinks.parquet import replace_partitions

ROW_RULES = (Rule("amount_present", "amount IS NOT NULL", WARNING_EXCLUDE),
             Rule("overdue_not_negative", "origin <> 'C2' OR amount >= 0", WARNING),
             Rule("account_length", "length(account_id) = 7", ERROR))
MONTH_RULES = (Rule("positive_total", "sum(amount) > 0", ERROR),)


def load_with_rules(ledger: DataFrame, workspace: str, row_rules=ROW_RULES, month_rules=MONTH_RULES) -> DataFrame:
    """Load the months of ``ledger`` that pass; returns each rule's outcome per month.

    ``row_rules`` hold for every row, ``month_rules`` are aggregate conditions on
    all rows of a month.  A failed error keeps the month out; an excluding rule
    leaves out the rows that fail it (a month rule: all of them).  The checked
    rows are saved once, and the outcomes, ``failed_rows`` and the table
    ``ledger_month`` are made from them.
    """
    spark = ledger.sparkSession
    with_failed_rules(ledger, list(row_rules), "failed").write.parquet(f"{workspace}/checked")
    checked = spark.read.parquet(f"{workspace}/checked")
    excluding = F.array(*[F.lit(r.name) for r in row_rules if r.severity == WARNING_EXCLUDE]).cast("array<string>")
    kept = ~F.arrays_overlap("failed", excluding)
    rules = [*row_rules, *month_rules]
    failures = ([F.count_if(F.array_contains("failed", r.name)) for r in row_rules]
                + [r.fails().cast("long") for r in month_rules])
    months = checked.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), F.count_if(kept).alias("kept"),
                                           *[f.alias(f"_{i}") for i, f in enumerate(failures)])
    stopped = F.lit(False)
    for i, r in enumerate(rules):
        if r.severity == ERROR or (r.severity == WARNING_EXCLUDE and i >= len(row_rules)):
            stopped = stopped | (F.col(f"_{i}") > 0)
    outcomes = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity"),
                                  F.col(f"_{i}").alias("failed"),
                                  (F.col("rows") if i < len(row_rules) else F.lit(1).cast("long")).alias("total"))
                         for i, r in enumerate(rules)])
    (months.withColumn("rows_loaded", F.when(stopped, 0).otherwise(F.col("kept")))
     .select("period", F.inline(outcomes), "rows_loaded").write.parquet(f"{workspace}/outcomes"))
    results = spark.read.parquet(f"{workspace}/outcomes")
    checked.withColumn("rule", F.explode("failed")).drop("failed").write.parquet(f"{workspace}/failed_rows")
    loaded = results.where("rows_loaded > 0").select("period").distinct()
    replace_partitions(checked.where(kept).join(loaded, "period", "left_semi").select(*LEDGER_MONTH.names),
                       f"{workspace}/{LEDGER_MONTH.name}", list(LEDGER_MONTH.partition_by), allow_empty=True)
    return results


def balance_check(ledger: DataFrame, has_totals: bool = False) -> DataFrame:
    """Whether assets equal liabilities plus equity, per month and institution.

    Balance-sheet accounts beginning with 1, 2 and 3 are summed; with
    ``has_totals`` the files also list subtotals, and only the accounts 1000000,
    2000000 and 3000000 count.
    """
    kind = F.substring("account_id", 1, 1)
    rows = ledger.where((F.col("origin") == "B1") & kind.isin("1", "2", "3"))
    counts = F.col("account_id").isin("1000000", "2000000", "3000000") if has_totals else F.lit(True)
    totals = [sum_amount(F.when((kind == digit) & counts, F.col("amount"))).alias(name)
              for digit, name in (("1", "assets"), ("2", "liabilities"), ("3", "equity"))]
    difference = (F.col("assets") - F.col("liabilities") - F.col("equity")).try_cast(AMOUNT_TYPE)
    return (rows.groupBy("period", "institution_id").agg(*totals).withColumn("difference", difference)
            .withColumn("balanced", F.coalesce(F.col("difference") == 0, F.lit(False))))
