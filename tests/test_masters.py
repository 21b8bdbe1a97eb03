"""Merges, change tracking and the month-by-month master replay."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators import merge
from ledgerlake.plans.masters import BUSINESS_LINE, PRODUCT, MasterReplay
from tests.builders import make_landing

MONTHS = ["2023-01-01", "2023-02-01", "2023-03-01", "2023-04-01"]


def bl_file(did, month, lines):
    return (did, f"catalog/BUSINESS_LINE_{month}.txt", did, lines)


def test_merge_full_actions(spark):
    target = spark.createDataFrame([("A", "x"), ("B", "y"), ("C", None), ("D", "z")], "k string, name string")
    feed = spark.createDataFrame([("A", "x"), ("B", "Y"), ("C", None), ("E", "new")], "k string, name string")
    got = {r["k"]: (r["name"], r["action"]) for r in merge.merge_full(target, feed, "k", ["name"]).collect()}
    assert got == {"A": ("x", "unchanged"), "B": ("Y", "update"), "C": (None, "unchanged"),
                   "D": ("z", "missing"), "E": ("new", "insert")}
    deleted = {r["k"] for r in merge.merge_full(target, feed, "k", ["name"], on_missing="delete").collect()}
    assert deleted == {"A", "B", "C", "E"}
    repeated = spark.createDataFrame([("A", "1"), ("A", "2")], "k string, name string")
    assert merge.merge_full(target, repeated, "k", ["name"]).count() == 0


def test_insert_update_and_selective(spark):
    target = spark.createDataFrame([("A", "x"), ("B", "y")], "k string, name string")
    feed = spark.createDataFrame([("B", "Y"), ("E", "e")], "k string, name string")
    ins = {r["k"]: (r["name"], r["inserted"]) for r in merge.merge_insert_only(target, feed, "k", ["name"]).collect()}
    assert ins == {"A": ("x", False), "B": ("y", False), "E": ("e", True)}
    upd = {r["k"]: (r["name"], r["updated"]) for r in merge.merge_update_only(target, feed, "k", ["name"]).collect()}
    assert upd == {"A": ("x", False), "B": ("Y", True)}
    accounts = spark.createDataFrame([("1", "n1", "p", "c"), ("2", "n2", "q", "d")],
                                     "k string, name string, product string, concept string")
    patch = spark.createDataFrame([("1", "", None), ("9", "z", "z")], "k string, product string, concept string")
    out = {r["k"]: tuple(r) for r in merge.merge_selective_update(accounts, patch, "k", ["product", "concept"]).collect()}
    assert out["1"] == ("1", "n1", "", None, True)
    assert out["2"] == ("2", "n2", "q", "d", False)
    assert "9" not in out


def test_replay_tracks_changes_and_stops_at_first_failure(spark):
    land = make_landing(spark, [
        bl_file(1, "202301", ["EMPR;EMPRESAS", "PERS;PERSONAS", "GLOB;GLOBAL"]),
        bl_file(2, "202302", ["EMPR;EMPRESAS GRANDES", "PERS;PERSONAS", "GLOB;GLOBAL", " PERS ;OTRA"]),
        bl_file(3, "202303", ["EMPR;EMPRESAS", "PERS;PERSONAS", "VIVI;VIVIENDA"]),
        bl_file(4, "202304", ["EMPR;X", "EMPR;Y", "PERS;P"]),          # repeated key: fails
    ])
    rep = MasterReplay(land, BUSINESS_LINE, MONTHS, process="load_business_lines")
    assert rep.first_failure == "2023-04-01"
    assert rep.ok_months == MONTHS[:3]
    final = {r["business_line_id"]: r for r in rep.final().collect()}
    assert set(final) == {"EMPR", "PERS", "GLOB", " PERS ", "VIVI"}
    empr = final["EMPR"]
    assert (empr["name"], empr["name_old"], empr["name_changed_by"]) == \
        ("EMPRESAS", "EMPRESAS GRANDES", "load_business_lines")
    assert empr["name_changed_at"] == dt.datetime(2023, 3, 1)
    assert final["PERS"]["name_old"] is None and final["PERS"]["name_changed_at"] is None
    backups = {(r["run_id"], r["business_line_id"]) for r in rep.backups().collect()}
    assert ("2023-02-01", "GLOB") in backups and ("2023-03-01", " PERS ") in backups
    assert not any(run == "2023-01-01" for run, _ in backups)


def test_states_keep_previous_name_and_trace_inserts(spark):
    land = make_landing(spark, [
        (1, "catalog/PRODUCT_202301.txt", 1, ["AMORT     CREDITO AMORTIZABLE", "TARJ      TARJETAS"]),
        (2, "catalog/PRODUCT_202302.txt", 2, ["AMORT     CREDITO NUEVO", "TARJ      TARJETAS"]),
        (3, "catalog/PRODUCT_202303.txt", 3, ["AMORT     CREDITO NUEVO", "TARJ      TARJETAS"]),
    ])
    rep = MasterReplay(land, PRODUCT, MONTHS[:3], process="load_products")
    states = {(r["period"], r["product_id"]): r["name_old"] for r in rep.states().collect()}
    assert states[("2023-01-01", "AMORT")] is None
    assert states[("2023-02-01", "AMORT")] == "CREDITO AMORTIZABLE"
    assert states[("2023-03-01", "AMORT")] == "CREDITO AMORTIZABLE"
    trace = sorted((r["period"], r["old_value"], r["new_value"]) for r in rep.changes().collect()
                   if r["key_value"] == "AMORT")
    assert trace == [("2023-01-01", None, "CREDITO AMORTIZABLE"),
                     ("2023-02-01", "CREDITO AMORTIZABLE", "CREDITO NUEVO")]
