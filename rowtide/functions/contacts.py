"""Customer matching keys. Orders have contact fields but no customer id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, regexp_replace, trim, when

# Placeholder values the shop uses for a missing phone number.
UNKNOWN_PHONES = ("", "9999999999")


def valid_phone() -> Column:
    """Return the order's phone number, or null if it is missing or a placeholder."""
    return when(~col("phone").isin(*UNKNOWN_PHONES), col("phone"))


def normalized_address() -> Column:
    """Lowercase and trim the order's address and collapse repeated spaces. Return null if the result is empty."""
    return nullif(regexp_replace(trim(lower("address")), " {2,}", " "), lit(""))
