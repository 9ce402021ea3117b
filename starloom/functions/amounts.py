"""Column expressions for repairing and aggregating amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``quantity * abs(price)``. On null or int overflow, fall back to the raw amount if it is positive."""
    computed_amount = (quantity.cast("long") * F.abs(price.cast("long"))).try_cast(
        "int"
    )
    return F.coalesce(computed_amount, F.when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the raw price if positive, otherwise ``amount / quantity``."""
    return F.when(price > 0, price.cast("double")).otherwise(
        F.try_divide(amount, quantity)
    )


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return numerator / F.when(denominator > 0, denominator)
