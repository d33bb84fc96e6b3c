"""Exact monetary arithmetic on order lines, whose prices and discounts are stored as floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

# Smallest absolute value that overflows decimal(10,2) after rounding.
_OVERFLOW_THRESHOLD = 99_999_999.995


def to_cents(col_name: str) -> Column:
    """The column rounded half up to decimal(10,2), or null if it does not fit."""
    return col(col_name).try_cast("decimal(10,2)")


def line_amount() -> Column:
    """A line's exact value after its discount, as decimal(38,4); null if a factor is null or does not fit."""
    return _line_value(f"100 - {_to_hundredths('discount')}")


def line_gross() -> Column:
    """Return the exact line amount before discount, or null whenever `line_amount` is null."""
    return _line_value(f"IF({_to_hundredths('discount')} IS NULL, NULL, 100)")


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def rounded_total(total: Column | str) -> Column:
    """Round an exact sum half up to cents, the only rounding before it is reported. A null sum becomes 0."""
    return F.round(coalesce_zero(total), 2).cast("decimal(38,2)")


def _line_value(percent_paid: str) -> Column:
    cents = _to_hundredths("unit_price")
    return expr(
        f"CAST({cents} AS decimal(10,0)) * quantity * CAST({percent_paid} AS decimal(11,0)) * 0.0001"
    )


def _to_hundredths(col_name: str) -> str:
    """Build SQL equivalent to `to_cents` times 100, avoiding that cast's expensive float-to-string conversion.

    A float has 24 significant bits, so multiplying it by 100 in double precision is exact.
    """
    return f"IF(abs({col_name}) < {_OVERFLOW_THRESHOLD}D, bigint(double({col_name}) * 100 + signum({col_name}) / 2), NULL)"
