"""Period-over-period measures on a dense institution-account-month grid.

``lag`` over the months present would pair a month with the last month
*seen*, not the calendar month before it.  Instead each pair's month sums are
looked up by calendar month on a grid of the pair's months from its first
period to the last month of the data, so a gap month or a month after an
account disappears still yields a row with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE, sum_amount
from ledgerlake.functions.periods import is_january, month_sequence, shift_period

PAIR = ("institution_id", "account_id")


def monthly_sums(ledger: DataFrame, origins=None) -> DataFrame:
    """(institution_id, account_id, period, amount, wanted) summed per month (nulls add nothing).

    ``wanted`` tells whether any row has one of ``origins`` (all rows do by default).
    """
    wanted = F.lit(True) if origins is None else F.col("origin").isin(list(origins))
    return ledger.groupBy(*PAIR, "period").agg(sum_amount(F.col("amount")).alias("amount"), F.max(wanted).alias("wanted"))


def period_spine(ledger: DataFrame, last_period: str | None = None, origins=None) -> DataFrame:
    """Dense grid with current and previous calendar month amounts, of pairs with a row of ``origins`` if given.

    Rows are first summed per (pair, month) with map-side combining; each
    pair then gathers its month sums into a map (at most one entry per
    calendar month, so bounded by the calendar, not the data) and explodes
    the months from its first period to ``last_period`` (default: the
    ledger's last month), looking up the month and the month before.  Two
    shuffles, no joins.
    """
    sums = monthly_sums(ledger, origins)
    if last_period is None:
        row = sums.agg(F.max("period").alias("m")).first()
        last_period = row["m"] if row else None
    zero = F.lit(0).cast(AMOUNT_TYPE)
    if last_period is None:
        return sums.select(*PAIR, "period", F.lit(None).cast("string").alias("prev_period"),
                           zero.alias("amount_cur"), zero.alias("amount_prev")).limit(0)
    per_pair = sums.groupBy(*PAIR).agg(
        F.min("period").alias("_first"),
        F.map_from_entries(F.collect_list(F.struct("period", "amount"))).alias("_m"),
        F.max("wanted").alias("_wanted")).filter("_wanted")
    grid = per_pair.select(*PAIR, "_m", F.explode(month_sequence(F.col("_first"), F.lit(last_period))).alias("period"))
    prev = shift_period(F.col("period"), -1)
    return grid.select(*PAIR, "period", prev.alias("prev_period"),
                       F.coalesce(F.try_element_at("_m", F.col("period")), zero).alias("amount_cur"),
                       F.coalesce(F.try_element_at("_m", prev), zero).alias("amount_prev"))


def delta_stock(spine: DataFrame) -> DataFrame:
    """Balance to monthly movement: cur - prev in every month, January included."""
    return spine.select(*PAIR, "period", (F.col("amount_cur") - F.col("amount_prev")).try_cast(AMOUNT_TYPE)
                        .alias("movement"))


def deaccumulate_ytd(spine: DataFrame) -> DataFrame:
    """Year-to-date to monthly: cur - prev, but cur alone in January."""
    monthly = F.when(is_january(F.col("period")), F.col("amount_cur")).otherwise(
        F.col("amount_cur") - F.col("amount_prev"))
    return spine.select(*PAIR, "period", monthly.try_cast(AMOUNT_TYPE).alias("monthly"))
