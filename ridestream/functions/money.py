"""Money is summed exactly as whole cents and turned into dollars at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """Dollars as a double to whole cents as a long.

    Null stays null, and so does an amount too large for a long (a corrupt
    value), rather than failing the job.
    """
    return F.round(amount * 100.0).try_cast("long")


def exact_cents(amount: Column) -> Column:
    """Dollars as a double to whole cents as a decimal of 38 digits, for sums that must hold any amount.

    Amounts of 10^36 dollars or more, infinite ones and NaN become null.
    """
    return F.round(amount * 100.0).try_cast("decimal(38,0)")


def dollars(total_cents: Column) -> Column:
    """Whole cents back to dollars as a double."""
    return total_cents.cast("double") / 100.0
