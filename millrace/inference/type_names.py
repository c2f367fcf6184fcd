"""Type naming rules shared by schema inference for JSON and typed payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PRECISION = 38
# Resolves fields with mixed value types, highest precedence first.
TYPE_PRECEDENCE = ("decimal", "double", "bigint", "boolean", "string")


def digit_count(number_text: Column) -> Column:
    """Count the digits in a numeric string, ignoring leading zeros. The result is at least 1."""
    return F.greatest(
        F.length(F.ltrim(F.translate(number_text, "-.,", ""), F.lit("0"))), F.lit(1)
    )


def decimal_precision(digits: Column, scale: Column) -> Column:
    """Return the decimal precision for a value. Fractional digits count twice to leave headroom for larger values."""
    return F.least(digits + scale, F.lit(MAX_PRECISION))


def decimal_name(precision: Column, scale: Column) -> Column:
    """Return the type name ``decimal(P,S)``, or null if either argument is null."""
    return F.concat(F.lit("decimal("), precision, F.lit(","), scale, F.lit(")"))
