"""Map source frames onto a table contract: rename, cast, default, drop the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_columns(df: DataFrame, contract, mapping: dict | None = None) -> DataFrame:
    """Select exactly the contract's columns, in its order.

    ``mapping`` gives the source column of each contract column (default: the
    same name).  Values are cast with ``try_cast`` so that a value that cannot
    be cast becomes null (and is reported by the not-null rule) instead of
    failing the job.  Contract columns without a source get their default
    (a SQL literal) or null.
    """
    mapping = dict(mapping or {})
    cols = []
    for name, typ in contract.columns:
        src = mapping.get(name, name if name in df.columns else None)
        if src is not None:
            cols.append(F.col(src).try_cast(typ).alias(name))
        elif name in contract.defaults:
            cols.append(F.expr(contract.defaults[name]).try_cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def auto_mapping(df: DataFrame, contract) -> dict:
    """Contract column -> source column whose name equals it ignoring case."""
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    return {name: by_lower[name.lower()] for name, _ in contract.columns if name.lower() in by_lower}


def map_columns_auto(df: DataFrame, contract) -> DataFrame:
    """``map_columns`` with the source columns matched by name, ignoring case."""
    mapping = auto_mapping(df, contract)
    cols = []
    for name, typ in contract.columns:
        if name in mapping:
            cols.append(F.col(f"`{mapping[name]}`").try_cast(typ).alias(name))
        elif name in contract.defaults:
            cols.append(F.expr(contract.defaults[name]).try_cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def apply_defaults(df: DataFrame, defaults: dict, types: dict | None = None) -> DataFrame:
    """Give columns missing from ``df`` their default (SQL literal) cast to their type."""
    types = types or {}
    add = {c: F.expr(v).try_cast(types.get(c, "string")) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(add) if add else df
