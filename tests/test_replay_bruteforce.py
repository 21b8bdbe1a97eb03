"""The one-pass master replay against a literal month-by-month loop in Python."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.plans.masters import SPECS, MasterReplay
from ledgerlake.sources.landing import Landing


LENGTHS = {"business_line": {}, "product": {"product_id": (2, 10), "name": (5, 100)},
           "institution": {"institution_id": (3, 3), "name": (5, 100)},
           "account": {"account_id": (7, 7), "name": (5, 100)}}


def _bad_row(spec, row, rows):
    """A key or name that is missing or of a wrong length, or a key on several lines."""
    if row[spec.key] is None or row["name"] is None or [r[spec.key] for r in rows].count(row[spec.key]) > 1:
        return True
    return any(not lo <= len(row[col]) <= hi for col, (lo, hi) in LENGTHS[spec.name].items())


def _fails(spec, rows, period):
    """The checks of one month's feed, written out plainly."""
    n = len(rows)
    if (spec.min_rows is not None and n < spec.min_rows) or (spec.max_rows is not None and n > spec.max_rows):
        return True
    if spec.name != "account" and any(_bad_row(spec, r, rows) for r in rows):
        return True
    if spec.period_check:
        years = [r["year"] for r in rows if r["year"] is not None]
        months = [r["month"] for r in rows if r["month"] is not None]
        y, m = int(period[:4]), int(period[5:7])
        if not years or not months or {min(years), max(years)} != {y} or {min(months), max(months)} != {m}:
            return True
    return False


def brute_force(spec, feed_rows, months):
    master, last = {}, None
    for period in months:
        rows = [r for r in feed_rows if r["period"] == period]
        if _fails(spec, rows, period):
            break
        for r in [r for r in rows if not _bad_row(spec, r, rows)]:
            k = r[spec.key]
            if k in master and master[k]["name"] != r["name"]:
                master[k] = {"name": r["name"], "name_old": master[k]["name"],
                             "changed_at": dt.datetime(int(period[:4]), int(period[5:7]), 1)}
            elif k not in master:
                master[k] = {"name": r["name"], "name_old": None, "changed_at": None}
        last = period
    return master, last


@pytest.mark.parametrize("name", ["business_line", "product", "institution", "account"])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_replay_equals_month_loop(spark, data_dir, name, scale):
    land = Landing.read(spark, f"{data_dir}/{scale}")
    spec = SPECS[name]
    rep = MasterReplay(land, spec, process="load")
    feed = [r.asDict() for r in rep.feed.collect()]
    want, last = brute_force(spec, feed, land.months)
    assert rep.last_ok == last
    got = {r[spec.key]: r for r in rep.final().collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k]["name"] == w["name"]
        if "name_old" in spec.tracking_columns():
            assert got[k]["name_old"] == w["name_old"]
        if "name_changed_at" in spec.tracking_columns():
            assert got[k]["name_changed_at"] == w["changed_at"]
