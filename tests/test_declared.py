"""Tables loaded from declarations.  All lines are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerlake.jobs import master_jobs
from ledgerlake.jobs.common import landing
from ledgerlake.operators.quality import WARNING, WARNING_EXCLUDE, Rule
from ledgerlake.plans.declared import Declaration, Parent, load_declared_table
from ledgerlake.plans.masters import replay
from ledgerlake.session import new_workspace
from ledgerlake.sources.catalogs import classification_feed

from tests.builders import make_landing

RATES = Declaration(
    "rates", "catalog/RATE_{yyyymm}.txt", "catalog_line", (("code", "string"), ("rate", "decimal(9,2)"), ("unit", "string")),
    key=("code",), partition="month", key_severity=WARNING_EXCLUDE, separator="|",
    rules=(Rule("rate_positive", "rate > 0", WARNING_EXCLUDE), Rule("unit_given", "unit <> ''", WARNING)),
    parents=(Parent("unit", "units"),))


def test_a_further_table_needs_a_declaration_only(spark):
    files = [(1, "catalog/RATE_202301.txt", 1, ["a|1.5|x", "b|2|x", "old|1|x"]),
             (2, "catalog/RATE_202301.txt", 2, ["a|1.5|x", "b|2|", "", "c|-1|x", "d|3|x\r", "d|4|x", "|5|x", "e|much|x", "f|6"]),
             (3, "catalog/RATE_202302.txt", 3, ["a|7|x", "b|8|unknown"]), (4, "catalog/RATE_20230.txt", 3, ["z|1|x"]),
             (5, "catalog/RATE_202303.txt", 4, [])]
    units = spark.createDataFrame([("x",), ("",)], "unit string")
    folder = new_workspace(spark, "declared")
    got = load_declared_table(make_landing(spark, files), RATES, {"units": units}, folder)
    assert got.columns == ["month", "code", "rate", "unit"]
    assert sorted((r.month, r.code, float(r.rate), r.unit) for r in got.collect()) == [
        (202301, "", 5.0, "x"), (202301, "a", 1.5, "x"), (202301, "b", 2.0, ""), (202301, "f", 6.0, None)]
    saved = Counter((r.month, r.rule, r.severity) for r in spark.read.parquet(f"{folder}/rates_failures").collect())
    assert saved == {(202301, "primary_key", WARNING_EXCLUDE): 2, (202301, "rate_positive", WARNING_EXCLUDE): 2,
                     (202301, "unit_given", WARNING): 2, (202302, "foreign_key:unit", "ERROR"): 1}
    # A later load replaces the partitions of its own files.
    later = make_landing(spark, [(9, "catalog/RATE_202302.txt", 9, ["a|7|x"])])
    assert load_declared_table(later, RATES, {"units": units}, folder).count() == 5


def test_a_declaration_is_checked():
    with pytest.raises(ValueError):
        Declaration("t", "no placeholder", "catalog_line", (("a", "string"),), ("a",), "p")
    with pytest.raises(ValueError):
        Declaration("t", "f{n}", "catalog_line", (("a", "string"),), ("b",), "p")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_classification_history_equals_a_plain_version(spark, data_dir, size):
    land = landing(spark, f"{data_dir}/{size}")
    known = {t: {r[0] for r in replay(land, t).final().select(f"{t}_id").collect()} for t in ("product", "business_line")}
    versions = {}
    for r in classification_feed(land).collect():
        versions.setdefault(r.version, []).append((r.account_id, r.product_id, r.business_line_id, r.concept))
    want = []
    for version, rows in versions.items():
        if any(r[1] is not None and r[1] not in known["product"] for r in rows):
            continue
        times = Counter(r[0] for r in rows)
        want += [(version, *r) for r in rows if r[0] is not None and len(r[0]) == 7 and times[r[0]] == 1
                 and (r[2] is None or r[2] in known["business_line"])]
    got = master_jobs.load_declared_table(spark, f"{data_dir}/{size}").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str) and want
