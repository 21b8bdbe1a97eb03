"""Loading a table from its declaration alone.

A declaration names the files, their fields, the key, the rules and the parent
tables.  All checks of all files are evaluated together; a further table needs a
further declaration and no code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.quality import ERROR, WARNING, WARNING_EXCLUDE, Rule, length_rules
from ledgerlake.session import shared_root
from ledgerlake.sinks.parquet import read_table, replace_partitions
from ledgerlake.sources.landing import LINE_TABLES, Landing


@dataclass(frozen=True)
class Parent:
    """Each value of ``column`` that is not null must be in the same column of table ``table``."""

    column: str
    table: str
    severity: str = ERROR

    @property
    def rule(self) -> str:
        return f"foreign_key:{self.column}"


@dataclass(frozen=True)
class Declaration:
    """A table that is loaded from delimited text files, one partition for each file.

    ``path`` has one placeholder in braces, which stands for as many digits as
    it has letters; its value, as an integer, fills the column ``partition``.
    ``fields`` are (name, SQL type) in the order of the file; a field that a
    line lacks, or that is not of its type, is null.  A key must not be null or
    stand on several lines of a file.  A check's severity decides: ERROR fails
    the file, WARNING_EXCLUDE drops the row, WARNING only reports it.
    """

    name: str
    path: str
    lines: str
    fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    partition: str
    key_severity: str = ERROR
    separator: str = ";"
    rules: tuple[Rule, ...] = ()
    parents: tuple[Parent, ...] = ()

    def __post_init__(self):
        names = [name for name, _ in self.fields]
        if self.lines not in LINE_TABLES:
            raise ValueError(f"{self.name}: unknown line table {self.lines}")
        if len(re.findall(r"\{\w+\}", self.path)) != 1:
            raise ValueError(f"{self.name}: the path needs one placeholder")
        if unknown := {*self.key, *(p.column for p in self.parents)} - set(names):
            raise ValueError(f"{self.name}: unknown columns {sorted(unknown)}")
        if len({*names, self.partition}) != len(names) + 1:
            raise ValueError(f"{self.name}: repeated column")

    @property
    def pattern(self) -> str:
        before, letters, after = re.split(r"\{(\w+)\}", self.path)
        return f"^{re.escape(before)}([0-9]{{{len(letters)}}}){re.escape(after)}$"

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {kind}" for name, kind in ((self.partition, "int"), *self.fields))

    @property
    def severities(self) -> dict[str, str]:
        return ({"primary_key": self.key_severity} | {r.name: r.severity for r in self.rules}
                | {p.rule: p.severity for p in self.parents})


#: How accounts were classified by each version of the classification file.
CLASSIFICATION_HISTORY = Declaration(
    "classification_history", "catalog/ACCOUNT_CLASS_{nnn}.txt", "classification_line",
    (("account_id", "string"), ("product_id", "string"), ("business_line_id", "string"), ("concept", "string")),
    key=("account_id",), partition="version", key_severity=WARNING_EXCLUDE,
    rules=(*length_rules("account_id", 7, 7, WARNING_EXCLUDE), Rule("concept_given", "concept <> ''", WARNING)),
    parents=(Parent("product_id", "product"), Parent("business_line_id", "business_line", WARNING_EXCLUDE)))


def declared_rows(landing: Landing, table: Declaration) -> DataFrame:
    """(delivery_id, line_no, partition, fields) of each line that is not empty in the current files."""
    number = F.regexp_extract("file_path", table.pattern, 1)
    files = (landing.file_delivery.filter(F.col("file_path").rlike(table.pattern)).groupBy("file_path")
             .agg(F.max(F.struct("received_at", "delivery_id")).getField("delivery_id").alias("delivery_id"))
             .select("delivery_id", number.cast("int").alias(table.partition)))
    parts = F.split("line", re.escape(table.separator), -1)
    return (landing.raw_lines(table.lines).filter("line <> ''").join(landing.per_file(files), "delivery_id")
            .select("delivery_id", "line_no", table.partition,
                    *[F.get(parts, i).try_cast(kind).alias(name) for i, (name, kind) in enumerate(table.fields)]))


def with_failures(rows: DataFrame, table: Declaration, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``failed``, the names of the checks that a row fails.

    Keys and parent values are checked once for each distinct value, and only
    values that fail are joined to the rows.
    """
    checks: list[tuple[str, Column]] = [(r.name, r.fails()) for r in table.rules]
    file_key = [table.partition, *table.key]
    repeated = rows.groupBy(*file_key).count().filter("count > 1").select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(file_key)],
                                                                         F.lit(True).alias("_repeated"))
    rows = rows.join(repeated, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(file_key)], "left")
    null_key = F.greatest(*[F.col(c).isNull() for c in table.key], F.lit(False))
    checks.append(("primary_key", F.col("_repeated").isNotNull() | null_key))
    for i, parent in enumerate(table.parents):
        column = parent.column
        unknown = (rows.select(column).distinct().join(parents[parent.table].select(column), column, "left_anti")
                   .filter(F.col(column).isNotNull()).withColumn(f"_unknown{i}", F.lit(True)))
        rows = rows.join(unknown, column, "left")
        checks.append((parent.rule, F.col(f"_unknown{i}").isNotNull()))
    failed = F.array_compact(F.array(*[F.when(fails, name) for name, fails in checks]))
    return rows.select("delivery_id", "line_no", table.partition, *[name for name, _ in table.fields], failed.alias("failed"))


def load_declared_table(landing: Landing, table: Declaration, parents: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load every current file of a declared table; returns the table, which stands in ``folder/<name>``.

    A file replaces its own partition only.  Rows that failed a check are
    saved in ``folder/<name>_failures`` with its name and severity.
    """
    shared_root(landing.spark)
    checked = with_failures(declared_rows(landing, table).checkpoint(), table, parents).checkpoint()
    of = lambda severity: F.arrays_overlap("failed", F.array(*[F.lit(n) for n, s in table.severities.items() if s == severity]).cast("array<string>"))
    severity = F.create_map(*[F.lit(x) for pair in table.severities.items() for x in pair])
    (checked.withColumn("rule", F.explode("failed")).withColumn("severity", severity[F.col("rule")]).drop("failed")
     .write.mode("overwrite").parquet(f"{folder}/{table.name}_failures"))
    bad_files = checked.filter(of(ERROR)).select("delivery_id").distinct()
    good = checked.join(landing.per_file(bad_files), "delivery_id", "left_anti").filter(~of(WARNING_EXCLUDE))
    names = [table.partition, *(name for name, _ in table.fields)]
    replace_partitions(good.select(*names), f"{folder}/{table.name}", [table.partition], allow_empty=True)
    return read_table(landing.spark, f"{folder}/{table.name}", table.schema)
