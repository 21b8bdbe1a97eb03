"""Statement files (b1, r1, c1, c2): control headers, data lines and ledger rows.

A statement file's first line is a control header ``code<TAB>name``.  Every
line equal to it (wherever it appears in that file) and every empty line is
not data.  The first line of every delivery is found once per run and
delivery range (one row per delivery, checkpointed) and broadcast to the
lines, so the large line table is scanned once per use and never shuffled.
Jobs over some months read only the row groups of those months' deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import exact_total, parse_amount, zero_amount
from ledgerlake.sources.landing import STATEMENT_FAMILIES, Landing, delivery_range
from ledgerlake.sources.layouts import (COMPONENT_TEXT_COLUMNS, DEFAULT_STATEMENT_LAYOUTS,
                                        HEADER_LAYOUT, STATEMENT_TEXT_COLUMNS, layout_choice,
                                        parse_by_layout, with_splits)

LEDGER_AMOUNT_COLUMNS = ("amount_local", "amount_indexed", "amount_fx_indexed", "amount_foreign")


def statement_files(landing: Landing, families=STATEMENT_FAMILIES, periods=None,
                    institutions=None) -> DataFrame:
    """Current statement files, optionally restricted to periods and institutions."""
    files = landing.current_of(list(families))
    if periods is not None:
        files = files.where(F.col("period").isin(list(periods)))
    if institutions is not None:
        files = files.where(F.col("institution_id").isin(list(institutions)))
    return files


def scan_templated_paths(landing: Landing, family: str, periods, institutions=None) -> DataFrame:
    """Files of one family for a set of months (and institutions) by path template."""
    return (statement_files(landing, [family], periods, institutions)
            .select("file_path", "delivery_id", "period", "institution_id",
                    F.col("kind").alias("family")))


def statement_lines(landing: Landing, files: DataFrame | None = None, delivery_range=None) -> DataFrame:
    """All lines of current statement files (or of ``files``)."""
    return landing.lines_of(list(STATEMENT_FAMILIES), files, delivery_range)


def first_lines(landing: Landing, delivery_range=None) -> DataFrame:
    """One row per delivery with statement lines: its first line (smallest line_no).

    The smallest line number per delivery is a hash aggregation over two
    integer columns; the header text is then picked with a semi-join on
    (delivery_id, line_no), so the line text is never sorted or shuffled.
    The frame (one row per delivery, current or not) is computed once per
    landing and delivery range and checkpointed to the shared folder, so
    later reads of the statement lines need a single scan.
    """
    key = ("first_lines", delivery_range)
    if key not in landing._extra:
        from ledgerlake.session import shared_root
        shared_root(landing.spark)
        raw = landing.raw_lines("statement_line", delivery_range)
        firsts = raw.groupBy("delivery_id").agg(F.min("line_no").alias("line_no"))
        heads = raw.join(landing.per_file(firsts), ["delivery_id", "line_no"], "left_semi")
        landing._extra[key] = heads.select("delivery_id", F.col("line").alias("first_line")).checkpoint(eager=True)
    return landing._extra[key]


def _range(files: DataFrame | None):
    return None if files is None else delivery_range(files)


def control_headers(landing: Landing, files: DataFrame | None = None) -> DataFrame:
    """Each statement file's first line as a control record (current files by default)."""
    rng = _range(files)
    files = statement_files(landing) if files is None else files
    firsts = first_lines(landing, rng)
    parsed = HEADER_LAYOUT.columns(F.col("first_line"))
    return (files.join(landing.per_file(firsts), "delivery_id")
            .select("file_path", "delivery_id", "period", "kind",
                    F.col("institution_id").alias("path_code"),
                    parsed["header_code"].alias("header_code"),
                    parsed["header_name"].alias("header_name"),
                    "first_line"))


def data_lines(landing: Landing, files: DataFrame | None = None) -> DataFrame:
    """Lines of statement files that are neither empty nor equal to the file's header.

    ``files`` may be any deliveries of statement paths (current or not);
    when given, only the row groups of their delivery range are read.
    """
    rng = _range(files)
    files = statement_files(landing) if files is None else files
    lines = statement_lines(landing, files, rng)
    headers = first_lines(landing, rng)
    return (lines.join(landing.per_file(headers), "delivery_id")
            .where((F.col("line") != F.col("first_line")) & (F.col("line") != F.lit("")))
            .drop("first_line"))


def scan_layout_by_date(landing: Landing, layouts=DEFAULT_STATEMENT_LAYOUTS,
                        files: DataFrame | None = None) -> DataFrame:
    """Data lines of all statement families parsed with the layout valid at their period.

    Lines of files for which no layout is valid give no rows (see
    ``files_without_layout``).
    """
    lines = data_lines(landing, files)
    chosen = lines.withColumn("layout_id", layout_choice(layouts, F.col("kind"), F.col("period")))
    chosen = with_splits(chosen.where(F.col("layout_id").isNotNull()), layouts)
    fields = parse_by_layout(layouts, F.col("layout_id"), F.col("line"), STATEMENT_TEXT_COLUMNS)
    return (chosen
            .select("delivery_id", "line_no", "file_path", "period", "institution_id",
                    F.col("kind").alias("family"), "layout_id",
                    *[fields[n].alias(n) for n in STATEMENT_TEXT_COLUMNS]))


def files_without_layout(landing: Landing, layouts=DEFAULT_STATEMENT_LAYOUTS) -> DataFrame:
    """Current statement files whose period no layout of their family covers."""
    files = statement_files(landing)
    return (files.withColumn("layout_id", layout_choice(layouts, F.col("kind"), F.col("period")))
            .where(F.col("layout_id").isNull())
            .select("file_path", "delivery_id", "period", "institution_id", F.col("kind").alias("family")))


def scan_delimited(landing: Landing) -> DataFrame:
    """Balance-sheet and income-statement data lines split into string fields."""
    parsed = scan_layout_by_date(landing, files=statement_files(landing, ["b1", "r1"]))
    return parsed.select("delivery_id", "line_no", "period", "institution_id", "family",
                         "account_id", *COMPONENT_TEXT_COLUMNS)


def stamp_load_keys(parsed: DataFrame) -> DataFrame:
    """Period, institution and origin (family in upper case) of each parsed row."""
    return parsed.select("delivery_id", "line_no", "period", "institution_id",
                         F.upper("family").alias("origin"))


def normalize_amounts(parsed: DataFrame, layouts=DEFAULT_STATEMENT_LAYOUTS) -> DataFrame:
    """One row per parsed line and amount field of its layout, with the exact amount."""
    amount_fields = [c for c in STATEMENT_TEXT_COLUMNS if c != "account_id"]
    pairs = []
    for name in amount_fields:
        users = [lay.layout_id for lay in layouts if name in lay.names]
        if users:
            pairs.append(F.when(F.col("layout_id").isin(users),
                                F.struct(F.lit(name).alias("field"), F.col(name).alias("amount_text"))))
    exploded = parsed.select("delivery_id", "line_no",
                             F.explode(F.filter(F.array(*pairs), lambda x: x.isNotNull())).alias("f"))
    return exploded.select("delivery_id", "line_no", "f.field", "f.amount_text",
                           parse_amount(F.col("f.amount_text")).alias("amount"))


def with_amounts(parsed: DataFrame) -> DataFrame:
    """Ledger-shaped amounts: four components and their total for b1 and r1;
    for one-amount families the components are 0 and the total is the amount."""
    one_amount = F.col("amount_text").isNotNull() | F.col("family").isin("c1", "c2")
    names = [f"amount_{n}" for n in ("local", "indexed", "fx_indexed", "foreign")]
    # Each text is parsed once into its own column; the total then adds columns.
    parsed = parsed.withColumns({
        **{f"_{n}": F.when(one_amount, zero_amount()).otherwise(parse_amount(F.col(f"{n}_text"))) for n in names},
        "_single": F.when(one_amount, parse_amount(F.col("amount_text")))})
    total = F.when(one_amount, F.col("_single")).otherwise(exact_total(*[F.col(f"_{n}") for n in names]))
    out = parsed.withColumns({**{n: F.col(f"_{n}") for n in names}, "amount": total})
    return out.drop(*[f"_{n}" for n in names], "_single")


def total_components(landing: Landing) -> DataFrame:
    """b1 and r1 data lines: the four exact components and their exact total."""
    parsed = scan_layout_by_date(landing, files=statement_files(landing, ["b1", "r1"]))
    return with_amounts(parsed).select("delivery_id", "line_no", *LEDGER_AMOUNT_COLUMNS, "amount")


def union_statements(landing: Landing, periods=None, institutions=None,
                     layouts=DEFAULT_STATEMENT_LAYOUTS, files: DataFrame | None = None) -> DataFrame:
    """Every data line of every current statement file as a ledger row tagged by origin.

    ``periods`` and ``institutions`` restrict the files (and so the delivery
    range read); ``files`` may also list older deliveries of a path.
    """
    if files is None and (periods is not None or institutions is not None):
        files = statement_files(landing, periods=periods, institutions=institutions)
    parsed = scan_layout_by_date(landing, layouts, files)
    return (with_amounts(parsed)
            .select("delivery_id", "line_no", "period", "institution_id", "account_id",
                    F.upper("family").alias("origin"), *LEDGER_AMOUNT_COLUMNS, "amount"))
