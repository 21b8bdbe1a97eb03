"""Amount text to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(26,2)"
# Statement amounts are delivered in millions of pesos.
MILLIONS = 1_000_000
# A decimal number with an optional sign and at most two decimals, once the
# decimal comma has become a dot and outer blanks are gone.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})$"


def parse_amount(text: Column, scale: int = MILLIONS) -> Column:
    """Signed, zero-padded, decimal-comma text in units of ``scale`` -> decimal(26,2).

    Text that is not such a number (letters, units, '#N/A', blanks) gives null,
    never an error; the multiplication is exact.
    """
    t = F.trim(F.replace(text, F.lit(","), F.lit(".")))
    number = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(20,2)"))
    return (number * F.lit(scale).cast("decimal(20,0)")).try_cast(AMOUNT_TYPE)


def zero_amount() -> Column:
    return F.lit(0).cast(AMOUNT_TYPE)


def exact_total(*components: Column) -> Column:
    """Sum of components; any null component makes the total null."""
    total = components[0]
    for c in components[1:]:
        total = total + c
    return total.try_cast(AMOUNT_TYPE)


def sum_amount(c: Column) -> Column:
    """Aggregate sum as decimal(26,2), 0 when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0)).try_cast(AMOUNT_TYPE)
