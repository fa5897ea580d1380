"""Spend tiers used by the customer reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier cuts: 'Low' up to and including 500, 'Medium' up to and including 2000, 'High' above.
DEFAULT_CUTS = (500, 2000)


def spend_tier(amount: Column, cuts: tuple[float, float] = DEFAULT_CUTS) -> Column:
    """'Low', 'Medium' or 'High'; null for a null amount."""
    low, high = cuts
    return (F.when(amount <= F.lit(low), "Low")
            .when(amount <= F.lit(high), "Medium")
            .when(amount > F.lit(high), "High"))
