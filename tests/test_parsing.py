"""Landing files, headers, layouts and amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.amounts import parse_amount
from ledgerlake.sources import catalogs, statements
from ledgerlake.sources.landing import current_files
from tests.builders import b1_line, make_landing, money


def test_parse_amount_examples(spark):
    texts = [" 0000000001200,50", "-0000000000034,00", "#N/A", "    ", " 0000000003484.00",
             " O000000000067,00", "0000000058126,00 MM$", "12,345", "+5", None, " 9999999999999,99"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [Decimal("1200500000.00"), Decimal("-34000000.00"), None, None, Decimal("3484000000.00"),
                   None, None, None, Decimal("5000000.00"), None, Decimal("9999999999999990000.00")]


def test_current_files_picks_latest_then_greatest_id(spark):
    land = make_landing(spark, [
        (5, "statements/202301/b1202301001.txt", 3, ["001\tBANK"]),
        (7, "statements/202301/b1202301001.txt", 3, ["001\tBANK"]),   # same arrival, greater id
        (6, "statements/202301/b1202301001.txt", 1, ["001\tBANK"]),
        (8, "statements/202301/B1202301002.TXT", 2, ["002\tBANK"]),   # wrong case: not a file
        (9, "statements/202301/c1202301002.txt.tmp", 2, ["x"]),       # partial upload
        (10, "statements/202301/r1202302003.txt", 2, ["x"]),          # month differs from folder
        (11, "catalog/ACCOUNT_CLASS_002.txt", 2, ["1;2;3;4"]),
    ])
    rows = {r["file_path"]: r for r in current_files(land.file_delivery).collect()}
    assert set(rows) == {"statements/202301/b1202301001.txt", "catalog/ACCOUNT_CLASS_002.txt"}
    b1 = rows["statements/202301/b1202301001.txt"]
    assert (b1["delivery_id"], b1["deliveries"], b1["kind"], b1["period"], b1["institution_id"]) == \
        (7, 3, "b1", "2023-01-01", "001")
    assert rows["catalog/ACCOUNT_CLASS_002.txt"]["version"] == 2


def test_header_lines_dropped_everywhere_and_cr_stripped(spark):
    header = "001\tBANCO UNO"
    land = make_landing(spark, [
        (1, "statements/202301/b1202301001.txt", 1,
         [header + "\r", b1_line("1000001", money(1), money(2), money(3), money(4)) + "\r",
          header + "\r", "", b1_line("1000001", money(1), money(2), money(3), money(4)) + "\r"]),
        (2, "statements/202301/c1202301002.txt", 1, ["002\tBANCO DOS", header, "8000001\t" + money(5) + "\t"]),
        (3, "statements/202301/c2202301003.txt", 1, ["003\tONLY HEADER"]),
    ])
    lines = statements.data_lines(land).select("delivery_id", "line_no", "line").orderBy("delivery_id", "line_no")
    got = [(r[0], r[1], r[2]) for r in lines.collect()]
    assert got == [(1, 20, "1000001\t" + "\t".join([money(1), money(2), money(3), money(4)])),
                   (1, 50, "1000001\t" + "\t".join([money(1), money(2), money(3), money(4)])),
                   (2, 20, header),
                   (2, 30, "8000001\t" + money(5) + "\t")]
    heads = {r["file_path"]: r for r in statements.control_headers(land).collect()}
    assert heads["statements/202301/c2202301003.txt"]["header_name"] == "ONLY HEADER"
    assert heads["statements/202301/b1202301001.txt"]["header_code"] == "001"


def test_union_statements_components_and_nulls(spark):
    land = make_landing(spark, [
        (1, "statements/202301/b1202301001.txt", 1,
         ["001\tBANCO UNO", b1_line("1000001", money(1, 50), money(2), money(0), money(3, negative=True)),
          b1_line("1000002", money(1), "#N/A", money(1), money(1)), "1000003\t" + money(7)]),
        (2, "statements/202301/c1202301001.txt", 1, ["001\tBANCO UNO", "8000001\t" + money(4, 25) + "\t"]),
    ])
    rows = {(r["account_id"]): r for r in statements.union_statements(land).collect()}
    a = rows["1000001"]
    assert (a["amount_local"], a["amount_foreign"], a["amount"]) == \
        (Decimal("1500000.00"), Decimal("-3000000.00"), Decimal("500000.00"))
    assert rows["1000002"]["amount_indexed"] is None and rows["1000002"]["amount"] is None
    assert rows["1000003"]["amount_indexed"] is None and rows["1000003"]["amount"] is None
    c = rows["8000001"]
    assert (c["origin"], c["amount_local"], c["amount"]) == ("C1", Decimal("0.00"), Decimal("4250000.00"))
    assert c["institution_id"] == "001" and c["period"] == "2023-01-01"


def test_fixed_width_and_roster_records(spark):
    land = make_landing(spark, [
        (1, "catalog/PRODUCT_202301.txt", 1,
         ["AMORT     CREDITO AMORTIZABLE                   ", "TARJ      TARJETAS", "SHORT", "", "X"]),
        (2, "statements/202301/instructions/ROSTER.TXT", 1,
         ["REGISTRO", "Codigo\tRazon", "001\tBANCO UNO ", "007\tBANCO SIETE", "2023 fin de archivo", "12"]),
    ])
    prods = sorted((r["product_id"], r["name"]) for r in catalogs.product_feed(land).collect())
    assert prods == [("AMORT", "CREDITO AMORTIZABLE"), ("SHORT", None), ("TARJ", "TARJETAS"), ("X", None)]
    recs = sorted((r["institution_id"], r["name"]) for r in catalogs.roster_records(land).collect())
    assert recs == [("001", "BANCO UNO "), ("007", "BANCO SIETE"), ("2023 fin de archivo", None)]


def test_layout_by_date_picks_the_valid_layout_and_reports_uncovered_files(spark):
    from ledgerlake.sources.layouts import Layout
    land = make_landing(spark, [
        (1, "statements/202301/c1202301001.txt", 1, ["001\tBANCO UNO", "8000001\t" + money(4) + "\t"]),
        (2, "statements/202302/c1202302001.txt", 1, ["001\tBANCO UNO", "8000001\t" + money(5) + "\tX"]),
        (3, "statements/202303/c2202303001.txt", 1, ["001\tBANCO UNO", "9000001\t" + money(6) + "\t"]),
    ])
    layouts = (Layout("c1_old", "c1", ("account_id", "amount_text"), last_period="2023-01-01"),
               Layout("c1_new", "c1", ("account_id", None, "amount_text"), first_period="2023-02-01"))
    rows = {r["period"]: (r["layout_id"], r["amount_text"]) for r in
            statements.scan_layout_by_date(land, layouts).collect()}
    assert rows == {"2023-01-01": ("c1_old", money(4)), "2023-02-01": ("c1_new", "X")}
    missing = [r["file_path"] for r in statements.files_without_layout(land, layouts).collect()]
    assert missing == ["statements/202303/c2202303001.txt"]
