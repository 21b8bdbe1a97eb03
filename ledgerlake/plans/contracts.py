"""Table contracts: the columns, keys and partitions of the eight tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from ledgerlake.plans.measures import MEASURE_NAMES


@dataclass(frozen=True)
class TableContract:
    """A table's declared columns (name, SQL type), primary key and partitions.

    Columns reject nulls unless listed in ``nullable``.  ``defaults`` gives a
    SQL literal for columns a load leaves unmapped.
    """

    name: str
    columns: tuple
    key: tuple
    partition_by: tuple = ()
    nullable: tuple = ()
    defaults: dict = field(default_factory=dict)

    def __post_init__(self):
        names = [c for c, _ in self.columns]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.name}: repeated column")
        for k in self.key + self.partition_by + self.nullable + tuple(self.defaults):
            if k not in names:
                raise ValueError(f"{self.name}: unknown column {k}")

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


S, AMT = "string", "decimal(26,2)"

BUSINESS_LINE = TableContract(
    "business_line",
    (("business_line_id", S), ("name", S), ("name_old", S), ("name_changed_at", "timestamp"),
     ("name_changed_by", S)),
    ("business_line_id",), nullable=("name_old", "name_changed_at", "name_changed_by"))

PRODUCT = TableContract("product", (("product_id", S), ("name", S), ("name_old", S)),
                        ("product_id",), nullable=("name_old",))

INSTITUTION = TableContract("institution", (("institution_id", S), ("name", S)), ("institution_id",))

ACCOUNT = TableContract(
    "account",
    (("account_id", S), ("name", S), ("name_old", S), ("name_changed_at", "timestamp"),
     ("name_changed_by", S), ("business_line_id", S), ("product_id", S), ("concept", S)),
    ("account_id",),
    nullable=("name_old", "name_changed_at", "name_changed_by", "business_line_id", "product_id", "concept"))

INSTITUTION_MONTH = TableContract("institution_month", (("period", S), ("institution_id", S), ("name", S)),
                                  ("period", "institution_id"), ("period",))

ACCOUNT_MONTH = TableContract("account_month", (("period", S), ("account_id", S), ("name", S)),
                              ("period", "account_id"), ("period",))

LEDGER_MONTH = TableContract(
    "ledger_month",
    (("period", S), ("institution_id", S), ("account_id", S), ("origin", S),
     ("amount_local", AMT), ("amount_indexed", AMT), ("amount_fx_indexed", AMT), ("amount_foreign", AMT),
     ("amount", AMT)),
    ("period", "institution_id", "account_id"), ("period", "institution_id"))

MEASURES_MONTH = TableContract(
    "measures_month",
    (("period", S), ("institution_id", S), ("product_id", S), ("business_line_id", S))
    + tuple((m, AMT) for m in MEASURE_NAMES),
    ("period", "institution_id", "product_id", "business_line_id"), ("period",),
    nullable=("product_id", "business_line_id"))

CONTRACTS = {c.name: c for c in (BUSINESS_LINE, PRODUCT, INSTITUTION, ACCOUNT, INSTITUTION_MONTH,
                                 ACCOUNT_MONTH, LEDGER_MONTH, MEASURES_MONTH)}
