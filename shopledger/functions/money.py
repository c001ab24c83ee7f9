"""Money expressions: exact decimal arithmetic, half-away-from-zero rounding, safe ratios.

Money stays ``decimal`` until a report asks for a double, so sums do not depend on
how rows are split across tasks. Spark's ``round`` on decimals rounds half away
from zero, which is the rule every amount here follows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Share of the catalogue price taken as the cost of a unit when estimating margin.
DEFAULT_COST_RATIO = Decimal("0.7")


def money(col: Column, places: int = 2, precision: int = 18) -> Column:
    """Round ``col`` half away from zero to ``places`` and fix its decimal type."""
    return F.round(col, places).cast(f"decimal({precision},{places})")


def as_count(col: Column) -> Column:
    """An integer column as ``decimal(10,0)``, so products with decimals stay exact."""
    return col.cast("decimal(10,0)")


def exact_sum(col: Column) -> Column:
    """Sum skipping nulls, 0 when every value is null (decimal sums stay exact)."""
    return F.coalesce(F.sum(col), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the divisor is 0 or null.

    Both sides become doubles first: dividing wide decimals would keep only six
    places and round twice before any later rounding.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def literal_decimal(value: Decimal | str) -> Column:
    """A decimal literal whose precision is that of its digits (``0.7`` is ``decimal(2,1)``).

    A float literal would turn decimal arithmetic into double arithmetic.
    """
    d = Decimal(value)
    digits = len(d.as_tuple().digits)
    scale = max(0, -d.as_tuple().exponent)
    precision = max(digits, scale + 1)
    return F.lit(d).cast(f"decimal({precision},{scale})")
