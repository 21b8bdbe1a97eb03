"""Periods: a month is stored as the text of its first day, 'yyyy-MM-dd'."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_FORMAT = "yyyy-MM-dd"


def month_text_to_period(yyyymm: Column) -> Column:
    """'202307' -> '2023-07-01'; null stays null."""
    return F.concat(F.substring(yyyymm, 1, 4), F.lit("-"), F.substring(yyyymm, 5, 2), F.lit("-01"))


def period_of(year: Column, month: Column) -> Column:
    """First day of the month of integer year and month, as period text (null if invalid)."""
    text = F.format_string("%04d-%02d-01", year, month)
    return F.date_format(F.try_to_date(text, PERIOD_FORMAT), PERIOD_FORMAT)


def shift_period(period: Column, months: int) -> Column:
    """The period ``months`` calendar months after (negative: before) ``period``."""
    return F.date_format(F.add_months(F.to_date(period), months), PERIOD_FORMAT)


def month_index(period: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    d = F.to_date(period)
    return F.year(d) * 12 + F.month(d) - 1


def is_january(period: Column) -> Column:
    return F.month(F.to_date(period)) == 1


def period_from_date(value: Column) -> Column:
    """First day of the month of a date or timestamp, as period text."""
    return F.date_format(F.trunc(F.to_date(value), "month"), PERIOD_FORMAT)


def month_sequence(first: Column, last: Column) -> Column:
    """Array of the periods from ``first`` to ``last`` inclusive."""
    seq = F.sequence(F.to_date(first), F.to_date(last), F.expr("INTERVAL 1 MONTH"))
    return F.transform(seq, lambda d: F.date_format(d, PERIOD_FORMAT))


# Driver-side helpers for month parameters (a calendar, never data).

def parse_period(text: str) -> dt.date:
    text = str(text)
    if len(text) == 6 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:]), 1)
    d = dt.date.fromisoformat(text[:10])
    return d.replace(day=1)


def format_period(d: dt.date) -> str:
    return d.strftime("%Y-%m-%d")


def add_months(period: str, n: int) -> str:
    d = parse_period(period)
    k = d.year * 12 + d.month - 1 + n
    return format_period(dt.date(k // 12, k % 12 + 1, 1))


def month_range(first: str, last: str) -> list[str]:
    out, cur = [], format_period(parse_period(first))
    last = format_period(parse_period(last))
    while cur <= last:
        out.append(cur)
        cur = add_months(cur, 1)
    return out


def run_stamp(period: str) -> dt.datetime:
    """The run stamp of a month's load: its first day at 00:00 UTC."""
    d = parse_period(period)
    return dt.datetime(d.year, d.month, 1, tzinfo=dt.timezone.utc)
