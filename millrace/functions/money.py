"""Money arithmetic that is exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38,2)"


def line_amount() -> Column:
    """Return the order line amount: quantity times unit price."""
    return F.col("quantity") * F.col("price_at_purchase")


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL``, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)
