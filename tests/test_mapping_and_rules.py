"""Mapping onto a table's columns, files by path template, and rules over files and months, with expected rows."""

from __future__ import annotations

from decimal import Decimal

from ledgerlake.jobs import landing_jobs, master_jobs
from ledgerlake.jobs.common import landing
from ledgerlake.operators import mapping
from ledgerlake.plans import reports
from ledgerlake.plans.contracts import TableContract
from ledgerlake.sources.catalogs import chart_feed
from ledgerlake.sources.statements import scan_templated_paths, union_statements
from tests.builders import make_landing, money


def test_columns_are_renamed_cast_and_defaulted(spark):
    contract = TableContract("t", (("a", "int"), ("b", "string"), ("c", "decimal(5,2)"), ("d", "string")), ("a",), defaults={"d": "'x'"})
    rows = spark.createDataFrame([("1", "7.5", "z"), ("no", None, "z")], "A string, C string, extra string")
    as_tuples = lambda frame: [tuple(r) for r in frame.collect()]
    assert as_tuples(mapping.map_columns(rows, contract, {"a": "extra", "b": "A"})) == [(None, "1", None, "x"), (None, "no", None, "x")]
    assert as_tuples(mapping.map_columns_auto(rows, contract)) == [(1, None, Decimal("7.50"), "x"), (None, None, None, "x")]


def test_mapped_ledger_rows_are_the_statement_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = union_statements(landing(spark, folder))
    for mapped in (landing_jobs.map_columns(spark, folder), landing_jobs.map_columns_auto(spark, folder)):
        both = [c for c in mapped.columns if c in rows.columns]
        assert {"period", "institution_id", "account_id", "origin", "amount"} <= set(both)
        want = rows.select(*both)
        assert mapped.select(*both).exceptAll(want).count() == 0 and mapped.count() == want.count()


def test_new_accounts_take_defaults(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    land = landing(spark, folder)
    accounts = {r.account_id for r in chart_feed(land).filter(f"period = '{land.months[0]}'").collect()}
    got = master_jobs.apply_defaults(spark, folder, {"concept": "upper('none')", "product_id": "7"}).collect()
    assert sorted(r.account_id for r in got) == sorted(accounts)
    assert {(r.business_line_id, r.product_id, r.concept) for r in got} == {(None, "7", "NONE")}


def statements(*files):
    """(family, month, institution, lines) as deliveries in order."""
    return [(i, f"statements/{month}/{family}{month}{institution}.txt", i, lines)
            for i, (family, month, institution, lines) in enumerate(files, 1)]


def test_files_by_template(spark):
    land = make_landing(spark, [*statements(("b1", "202101", "001", ["x"]), ("b1", "202101", "001", ["x"]), ("b1", "202102", "002", ["x"]),
                                            ("c1", "202101", "001", ["x"]), ("b1", "202103", "001", ["x"])),
                                (9, "statements/202101/b1202101003.txt.tmp", 0, ["x"]), (10, "statements/202101/b1202102004.txt", 0, ["x"])])
    found = lambda *wanted: {(r.delivery_id, r.period, r.institution_id, r.family) for r in scan_templated_paths(land, "b1", *wanted).collect()}
    assert found(["2021-01-01", "2021-02-01"]) == {(2, "2021-01-01", "001", "b1"), (3, "2021-02-01", "002", "b1")}
    assert found(["2021-01-01", "2021-02-01"], ["002"]) == {(3, "2021-02-01", "002", "b1")}


def test_row_count_stated_in_the_header(spark):
    line = f"9000001\t{money(1)}\t"
    land = make_landing(spark, statements(
        ("c2", "202101", "001", ["001\tA\t 2 ", line, line]), ("c2", "202101", "002", ["002\tB\t+1", line]),
        ("c2", "202101", "003", ["003\tC"]), ("c2", "202101", "004", []), ("c2", "202101", "005", ["005\tE\t3", line, "", line])))
    got = {r.file_path[-7:-4]: (r.stated_rows, r.data_rows, r.matches) for r in reports.dq_header_row_count(land).collect()}
    assert got == {"001": (2, 2, True), "002": (None, 1, None), "003": (None, 0, None), "005": (3, 2, False)}


def test_totals_of_both_months_must_be_positive(spark):
    file = lambda month, amount, negative=False: ("c2", month, "001", ["001\tA", f"9000001\t{money(amount, negative=negative)}\t"])
    land = make_landing(spark, statements(file("202101", 5), file("202102", 7, True), ("c2", "202104", "001", ["001\tA"])))
    got = {(r.period, r.rule): r for r in reports.dq_aggregate_rule(land).collect()}
    assert {k: r.passed for k, r in got.items()} == {
        (f"2021-{m:02d}-01", f"{side}_positive"): (m, side) == (2, "prev") for m in (2, 3, 4) for side in ("cur", "prev")}
    assert got["2021-02-01", "cur_positive"].value == -7_000_000 and got["2021-02-01", "prev_positive"].value == 5_000_000


def test_cap_on_new_accounts(spark):
    chart = lambda n, month, accounts: (n, f"statements/2021{month}/CHART-ACCOUNTS.TXT", n, [f"2021\t{month}\t{a}\tACCOUNT {a}" for a in accounts])
    first = range(1000001, 1000021)
    land = make_landing(spark, [chart(1, "01", first), chart(2, "02", [*first, 2000001]), chart(3, "03", [*first, 2000001, 2000002, 2000003, 2000003])])
    got = lambda **limits: [(r.period, r.new_records, r.existing, r.fired) for r in reports.dq_new_record_cap(land, **limits).orderBy("period").collect()]
    assert [r[1:3] for r in got()] == [(1, 20), (2, 21)]
    assert [r[3] for r in got()] == [False, False]
    assert [r[3] for r in got(cap=1)] == [False, True] and [r[3] for r in got(share=0.06)] == [False, True]
