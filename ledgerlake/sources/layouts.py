"""Declarative file layouts: delimited or fixed-width fields, valid between dates."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """How the data lines of one family of files are split into string fields.

    ``fields`` are the field names in position order (a name of ``None``
    skips that field).  A delimited layout splits on ``separator`` (a literal
    character, not a pattern); a fixed-width layout cuts ``positions``
    (zero-based, end-exclusive character offsets).  The layout applies to the
    periods from ``first_period`` to ``last_period`` inclusive (None: open).
    """

    layout_id: str
    family: str
    fields: tuple
    separator: str | None = "\t"
    positions: tuple | None = None
    first_period: str | None = None
    last_period: str | None = None
    trim: bool = False

    def __post_init__(self):
        if (self.separator is None) == (self.positions is None):
            raise ValueError(f"layout {self.layout_id}: give a separator or positions, not both")
        if self.positions is not None and len(self.positions) != len(self.fields):
            raise ValueError(f"layout {self.layout_id}: one position pair per field")
        if self.positions is not None:
            for start, end in self.positions:
                if start < 0 or end <= start:
                    raise ValueError(f"layout {self.layout_id}: bad position ({start}, {end})")

    @property
    def names(self) -> list[str]:
        return [f for f in self.fields if f is not None]

    def valid_at(self, period: Column) -> Column:
        cond = F.lit(True)
        if self.first_period is not None:
            cond = cond & (period >= F.lit(self.first_period))
        if self.last_period is not None:
            cond = cond & (period <= F.lit(self.last_period))
        return cond

    def split(self, line: Column) -> Column:
        """The line split on the separator, keeping empty trailing fields."""
        return F.split(line, re.escape(self.separator), -1)

    def columns(self, line: Column, parts: Column | None = None) -> dict[str, Column]:
        """Field name -> string Column parsed from ``line`` (or from its ``parts``)."""
        out = {}
        if self.separator is not None:
            parts = self.split(line) if parts is None else parts
            for i, name in enumerate(self.fields):
                if name is not None:
                    value = F.get(parts, i)
                    out[name] = F.trim(value) if self.trim else value
        else:
            length = F.length(line)
            for (start, end), name in zip(self.positions, self.fields):
                if name is None:
                    continue
                value = F.when(length > start, F.substring(line, start + 1, end - start))
                out[name] = F.trim(value) if self.trim else value
        return out


# Statement layouts valid for all months: balance sheet and income statement
# carry four currency components, the two supplementary families one amount
# (the empty field after their trailing tab is ignored).
FOUR_COMPONENT_FIELDS = ("account_id", "amount_local_text", "amount_indexed_text",
                         "amount_fx_indexed_text", "amount_foreign_text")
ONE_AMOUNT_FIELDS = ("account_id", "amount_text")

DEFAULT_STATEMENT_LAYOUTS = (
    Layout("b1", "b1", FOUR_COMPONENT_FIELDS),
    Layout("r1", "r1", FOUR_COMPONENT_FIELDS),
    Layout("c1", "c1", ONE_AMOUNT_FIELDS),
    Layout("c2", "c2", ONE_AMOUNT_FIELDS),
)

STATEMENT_TEXT_COLUMNS = ("account_id", "amount_text", "amount_local_text", "amount_indexed_text",
                          "amount_fx_indexed_text", "amount_foreign_text")
COMPONENT_TEXT_COLUMNS = FOUR_COMPONENT_FIELDS[1:]

# Catalog layouts.
BUSINESS_LINE_LAYOUT = Layout("business_line", "business_line", ("business_line_id", "name"), ";")
PRODUCT_LAYOUT = Layout("product", "product", ("product_id", "name"), None,
                        positions=((0, 9), (10, 48)), trim=True)
ROSTER_LAYOUT = Layout("roster", "roster", ("institution_id", "name"), "\t")
CHART_LAYOUT = Layout("chart", "chart", ("year", "month", "account_id", "name"), "\t")
CLASSIFICATION_LAYOUT = Layout("classification", "classification",
                               ("account_id", "product_id", "business_line_id", "concept"), ";")
HEADER_LAYOUT = Layout("header", "header", ("header_code", "header_name"), "\t")


def layout_choice(layouts, family: Column, period: Column) -> Column:
    """The id of the first layout of ``family`` valid at ``period`` (null: none)."""
    choice = None
    for lay in layouts:
        cond = (family == F.lit(lay.family)) & lay.valid_at(period)
        choice = F.when(cond, F.lit(lay.layout_id)) if choice is None else choice.when(cond, F.lit(lay.layout_id))
    return choice if choice is not None else F.lit(None).cast("string")


def split_columns(layouts) -> dict[str, str]:
    """Separator -> name of the column holding lines split on it."""
    seps = sorted({lay.separator for lay in layouts if lay.separator is not None})
    return {sep: f"_parts_{i}" for i, sep in enumerate(seps)}


def with_splits(df, layouts, line: str = "line"):
    """Add one split column per distinct separator, so each line is split once.

    Spark moves conditions on the parsed fields (of later filters and joins) down to
    the line scan, where each would split the line again.  It does not move them
    below a generated column, so the split is generated from an array of one.
    """
    for sep, name in split_columns(layouts).items():
        df = df.select("*", F.explode(F.array(F.split(F.col(line), re.escape(sep), -1))).alias(name))
    return df


def parse_by_layout(layouts, layout_id: Column, line: Column, names) -> dict[str, Column]:
    """One Column per name, taken from whichever layout ``layout_id`` selects.

    Expects the split columns of ``with_splits`` on the frame.
    """
    splits = split_columns(layouts)
    parsed = {lay.layout_id: lay.columns(line, F.col(splits[lay.separator]) if lay.separator else None)
              for lay in layouts}
    out = {}
    for name in names:
        expr = None
        for lay in layouts:
            if name in parsed[lay.layout_id]:
                cond = layout_id == F.lit(lay.layout_id)
                value = parsed[lay.layout_id][name]
                expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        out[name] = expr if expr is not None else F.lit(None).cast("string")
    return out
