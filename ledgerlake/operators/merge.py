"""Keyed merges of a feed into a master, and change tracking of its columns.

All merges are joins on the key (a full outer join for a full load), with
null-safe comparison of values: a null and a value differ, two nulls are
equal.  They never collect rows to the driver; only the yes/no answer of the
duplicate-key check does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_repeated_key(feed: DataFrame, key) -> bool:
    """True if some key value occurs on more than one feed row."""
    keys = [key] if isinstance(key, str) else list(key)
    return bool(feed.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count())


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def merge_full(target: DataFrame, feed: DataFrame, key: str, columns, on_missing: str = "keep",
               check_repeats: bool = True) -> DataFrame:
    """Whole-feed merge: one row per key of target or feed with its action.

    action is 'insert' (only in the feed), 'update' (in both, some column
    differs), 'unchanged' (in both, equal) or 'missing' (only in the target;
    left out with ``on_missing='delete'``).  Values come from the feed for
    inserts and updates, from the target otherwise.  A key repeated in the
    feed makes the result empty.
    """
    if on_missing not in ("keep", "delete"):
        raise ValueError("on_missing must be 'keep' or 'delete'")
    columns = list(columns)
    spark = feed.sparkSession
    if check_repeats and has_repeated_key(feed, key):
        return spark.createDataFrame([], merged_schema(feed, key, columns))
    t = target.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_t_{c}") for c in columns],
                      F.lit(True).alias("_in_t"))
    f = feed.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_f_{c}") for c in columns],
                    F.lit(True).alias("_in_f"))
    joined = t.join(f, t["_k"].eqNullSafe(f["_k"]), "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_f = F.coalesce(F.col("_in_f"), F.lit(False))
    any_diff = F.lit(False)
    for c in columns:
        any_diff = any_diff | _differs(F.col(f"_t_{c}"), F.col(f"_f_{c}"))
    action = (F.when(in_f & ~in_t, "insert")
              .when(in_f & in_t & any_diff, "update")
              .when(in_f & in_t, "unchanged")
              .otherwise("missing"))
    out = joined.select(
        F.coalesce(f["_k"], t["_k"]).alias(key),
        *[F.when(in_f, F.col(f"_f_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in columns],
        action.alias("action"),
        *[F.col(f"_t_{c}").alias(f"{c}_before") for c in columns])
    if on_missing == "delete":
        out = out.where(F.col("action") != "missing")
    return out


def merged_schema(feed: DataFrame, key: str, columns) -> str:
    types = dict(feed.dtypes)
    cols = [f"{key} {types[key]}"] + [f"{c} {types[c]}" for c in columns] + ["action string"]
    cols += [f"{c}_before {types[c]}" for c in columns]
    return ", ".join(cols)


def merge_insert_only(target: DataFrame, feed: DataFrame, key: str, columns) -> DataFrame:
    """Target rows unchanged plus feed rows whose key is new; ``inserted`` marks them."""
    columns = list(columns)
    if has_repeated_key(feed, key):
        return feed.sparkSession.createDataFrame(
            [], ", ".join([f"{key} string"] + [f"{c} string" for c in columns] + ["inserted boolean"]))
    new = feed.join(target.select(key), key, "left_anti")
    return (target.select(key, *columns, F.lit(False).alias("inserted"))
            .unionByName(new.select(key, *columns, F.lit(True).alias("inserted"))))


def merge_update_only(target: DataFrame, feed: DataFrame, key: str, columns) -> DataFrame:
    """One row per target key, with the feed's values where the key is in the feed."""
    columns = list(columns)
    if has_repeated_key(feed, key):
        return feed.sparkSession.createDataFrame(
            [], ", ".join([f"{key} string"] + [f"{c} string" for c in columns] + ["updated boolean"]))
    f = feed.select(key, *[F.col(c).alias(f"_f_{c}") for c in columns], F.lit(True).alias("_in_f"))
    j = target.join(f, key, "left")
    in_f = F.coalesce(F.col("_in_f"), F.lit(False))
    changed = F.lit(False)
    for c in columns:
        changed = changed | _differs(F.col(c), F.col(f"_f_{c}"))
    return j.select(key,
                    *[F.when(in_f, F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c) for c in columns],
                    (in_f & changed).alias("updated"))


def merge_selective_update(target: DataFrame, patch: DataFrame, key: str, columns) -> DataFrame:
    """Patch ``columns`` of the target rows whose key is in ``patch``.

    Every other target column is kept; a null or empty patch value overwrites
    too; patch keys absent from the target are not inserted.  ``patched``
    marks the rows the patch reached.
    """
    columns = list(columns)
    p = patch.select(key, *[F.col(c).alias(f"_p_{c}") for c in columns], F.lit(True).alias("_in_p"))
    j = target.join(p, key, "left")
    in_p = F.coalesce(F.col("_in_p"), F.lit(False))
    out_cols = []
    for name in target.columns:
        if name in columns:
            out_cols.append(F.when(in_p, F.col(f"_p_{name}")).otherwise(F.col(name)).alias(name))
        else:
            out_cols.append(F.col(name))
    return j.select(*out_cols, in_p.alias("patched"))


def unknown_patch_keys(target: DataFrame, patch: DataFrame, key: str) -> DataFrame:
    """Patch rows whose key is not in the target (reported, never inserted)."""
    return patch.join(target.select(key), key, "left_anti")


def track_columns(merged: DataFrame, tracked, stamp: Column | None = None, process: str | None = None,
                  previous: DataFrame | None = None, key: str | None = None,
                  keep_old: bool = True, keep_stamps: bool = True) -> DataFrame:
    """Add ``<c>_old``, ``<c>_changed_at`` and ``<c>_changed_by`` after a merge.

    ``merged`` must carry ``<c>_before`` (the target's value) and ``action``.
    A column changed when the key was updated and its value differs from
    before; an insert is not a change.  Unchanged columns keep the tracking
    values of ``previous`` (the master before the merge).
    """
    out = merged
    if previous is not None:
        prev_cols = [F.col(f"{c}_{s}").alias(f"_prev_{c}_{s}") for c in tracked
                     for s in ("old", "changed_at", "changed_by") if f"{c}_{s}" in previous.columns]
        out = out.join(previous.select(key, *prev_cols), key, "left")
    for c in tracked:
        changed = (F.col("action") == "update") & ~F.col(c).eqNullSafe(F.col(f"{c}_before"))

        def prev(s, typ):
            name = f"_prev_{c}_{s}"
            return F.col(name) if name in out.columns else F.lit(None).cast(typ)

        if keep_old:
            out = out.withColumn(f"{c}_old", F.when(changed, F.col(f"{c}_before")).otherwise(prev("old", "string")))
        if keep_stamps:
            out = out.withColumn(f"{c}_changed_at", F.when(changed, stamp).otherwise(prev("changed_at", "timestamp")))
            out = out.withColumn(f"{c}_changed_by",
                                 F.when(changed, F.lit(process)).otherwise(prev("changed_by", "string")))
    return out.drop(*[c for c in out.columns if c.startswith("_prev_")])
