"""Feeds of the master files: roster, business lines, products, charts, classifications.

Non-statement files have no header: every non-empty line is a data line,
except in the free-text roster, where records are picked out of titles and
footers by their three-digit prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.landing import Landing
from ledgerlake.sources.layouts import (BUSINESS_LINE_LAYOUT, CHART_LAYOUT, CLASSIFICATION_LAYOUT,
                                        PRODUCT_LAYOUT, ROSTER_LAYOUT, Layout)


def _non_empty(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line") != F.lit(""))


def parse_lines(lines: DataFrame, layout: Layout, keep=("delivery_id", "line_no", "file_path", "period")) -> DataFrame:
    cols = layout.columns(F.col("line"))
    return lines.select(*keep, *[c.alias(n) for n, c in cols.items()])


def digit_prefix(line) -> "F.Column":
    """A roster record: at least four characters, the first three ASCII digits."""
    return (F.length(line) >= 4) & F.substring(line, 1, 3).rlike(r"^[0-9]{3}$")


def roster_records(landing: Landing) -> DataFrame:
    """Institution records of every current roster file."""
    lines = landing.lines_of("roster")
    return parse_lines(lines.where(digit_prefix(F.col("line"))), ROSTER_LAYOUT)


def business_line_feed(landing: Landing) -> DataFrame:
    return parse_lines(_non_empty(landing.lines_of("business_line")), BUSINESS_LINE_LAYOUT)


def product_feed(landing: Landing) -> DataFrame:
    return parse_lines(_non_empty(landing.lines_of("product")), PRODUCT_LAYOUT)


def chart_feed(landing: Landing) -> DataFrame:
    """Chart lines with year and month as integers (text that is not one gives null)."""
    parsed = parse_lines(_non_empty(landing.lines_of("chart")), CHART_LAYOUT)
    return parsed.withColumns({"year_text": F.col("year"), "month_text": F.col("month"),
                               "year": F.col("year").try_cast("int"),
                               "month": F.col("month").try_cast("int")})


def classification_feed(landing: Landing) -> DataFrame:
    lines = _non_empty(landing.lines_of("classification"))
    return parse_lines(lines, CLASSIFICATION_LAYOUT,
                       keep=("delivery_id", "line_no", "file_path", "version"))


def line_counts(lines: DataFrame, keys=("file_path",)) -> DataFrame:
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
