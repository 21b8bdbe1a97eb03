"""The whole banking system's statement, and values that break with their account's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE, sum_amount
from ledgerlake.functions.periods import is_january, month_index, month_sequence, shift_period
from ledgerlake.session import shared_root
from ledgerlake.sources.catalogs import roster_records
from ledgerlake.sources.landing import Landing
from ledgerlake.sources.statements import union_statements

#: The institution code under which the system itself is reported.
SYSTEM = "999"
#: Statements that add up from January on; the others are balances.
YEAR_TO_DATE = ("R1", "C1")
#: The files' unit in pesos.
UNIT = 1_000_000


def system_statement(landing: Landing, months_back: int = 3) -> DataFrame:
    """(period, origin, account_id, amount, estimated, institutions, reported) over each month's roster.

    Where an institution's file is missing or has no data lines, its latest one
    of up to ``months_back`` months before stands in, for year-to-date
    statements only within the year; ``estimated`` is what such files add.
    ``reported`` is what the system's own files say, null if they lack the account.
    """
    shared_root(landing.spark)
    file = ("delivery_id", "period", "institution_id", "origin")
    sums = union_statements(landing).groupBy(*file, "account_id").agg(sum_amount(F.col("amount")).alias("amount")).checkpoint()
    filled = sums.select(*file).distinct()
    roster = roster_records(landing).select("period", "institution_id").filter(F.col("institution_id") != SYSTEM).distinct()
    reach = filled.withColumnRenamed("period", "source").select(
        "*", F.explode(month_sequence(F.col("source"), shift_period(F.col("source"), months_back))).alias("period"))
    same_year = F.substring("period", 1, 4) == F.substring("source", 1, 4)
    chosen = (reach.filter(~F.col("origin").isin(*YEAR_TO_DATE) | same_year)
              .join(roster, ["period", "institution_id"], "left_semi")
              .groupBy("period", "institution_id", "origin").agg(F.max(F.struct("source", "delivery_id")).alias("s"))
              .select("s.delivery_id", "period", (F.col("s.source") != F.col("period")).alias("stands_in"), F.lit(False).alias("system")))
    own = filled.filter(F.col("institution_id") == SYSTEM).select(
        "delivery_id", "period", F.lit(False).alias("stands_in"), F.lit(True).alias("system"))
    used = sums.drop("period").join(landing.per_file(chosen.unionAll(own)), "delivery_id")
    of = lambda condition: F.when(condition, F.col("amount"))
    return (used.groupBy("period", "origin", "account_id").agg(
        sum_amount(of(~F.col("system"))).alias("amount"), sum_amount(of(F.col("stands_in"))).alias("estimated"),
        F.count(of(~F.col("system"))).alias("institutions"), F.sum(of(F.col("system"))).try_cast(AMOUNT_TYPE).alias("reported"))
        .filter("institutions > 0"))


def _median(ordered: Column) -> Column:
    """The median of an array in order."""
    at = lambda i: F.get(ordered, F.floor(i).cast("int"))
    return (at((F.size(ordered) - 1) / 2) + at(F.size(ordered) / 2)) / 2


def ledger_anomalies(rows: DataFrame, distance: float = 10.0, months: int = 12, least_months: int = 6) -> DataFrame:
    """Values of ledger rows that lie further from their history's median than ``distance`` times its spread.

    A value is an account's sum in a month, for year-to-date statements what the
    month added.  Its history is the ``months`` calendar months before, of which
    at least ``least_months`` must have a value.  ``cause`` tells whether the
    value would fit with its sign turned, or in another unit.
    """
    keys = ("institution_id", "account_id", "origin")
    month = W.partitionBy(*keys).orderBy("month")
    sums = (rows.groupBy(*keys, "period").agg(F.sum("amount").alias("total")).filter("total IS NOT NULL")
            .withColumn("month", month_index(F.col("period"))))
    before = F.max("total").over(month.rangeBetween(-1, -1))
    moved = F.when(F.col("origin").isin(*YEAR_TO_DATE) & ~is_january(F.col("period")), F.col("total") - before).otherwise(F.col("total"))
    values = sums.withColumn("value", moved.try_cast(AMOUNT_TYPE)).filter("value IS NOT NULL").withColumn("v", F.col("value").cast("double"))
    history = values.withColumn("history", F.collect_list("v").over(month.rangeBetween(-months, -1))).filter(
        F.size("history") >= least_months)
    # Each step works on an array of one element, so that its result is computed once however often the next ones use it.
    ordered = F.transform(F.array(F.sort_array("history")), lambda h: F.struct(h.alias("h"), _median(h).alias("expected")))
    distances = F.transform(ordered, lambda s: F.struct(s.expected.alias("expected"), F.sort_array(
        F.transform(s.h, lambda x: F.abs(x - s.expected))).alias("distances")))
    judged = history.select("period", *keys, "value", "v", F.inline(F.transform(distances, lambda s: F.struct(
        s.expected.alias("expected"),
        F.greatest(_median(s.distances), F.abs(s.expected) * 0.01, F.lit(float(UNIT))).alias("spread")))))
    fits = lambda v: F.abs(v - F.col("expected")) <= F.col("spread") * distance
    v = F.col("v")
    other_unit = fits(v * 1e3) | fits(v * 1e6) | fits(v / 1e3) | fits(v / 1e6)
    cause = F.when(fits(-v), "sign").when(other_unit & ~fits(F.lit(0.0)), "unit").otherwise("jump")
    return judged.filter(~fits(v)).select("period", *keys, "value", "expected", "spread", cause.alias("cause"))
