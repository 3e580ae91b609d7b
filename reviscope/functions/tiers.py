"""Market-capitalisation tiers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels, smallest first, and their upper bounds in US dollars (inclusive).
CAP_TIERS = (
    ("Small-cap (<$2B)", 1),
    ("Mid-cap ($2-10B)", 2),
    ("Large-cap ($10-200B)", 3),
    ("Mega-cap (>$200B)", 4),
)
SMALL_BELOW = Decimal("2e9")
MID_UP_TO = Decimal("1e10")
LARGE_UP_TO = Decimal("2e11")


def cap_tier_order(market_cap: Column) -> Column:
    """Tier number 1-4, compared exactly; a missing capitalisation counts as small."""
    cap = market_cap.cast("decimal(20,2)")
    return (F.when(cap.isNull() | (cap < F.lit(SMALL_BELOW)), 1)
            .when(cap <= F.lit(MID_UP_TO), 2)
            .when(cap <= F.lit(LARGE_UP_TO), 3)
            .otherwise(4))


def cap_tier_label(order: Column) -> Column:
    """Label of a tier number."""
    out = F.lit(None).cast("string")
    for label, number in reversed(CAP_TIERS):
        out = F.when(order == number, F.lit(label)).otherwise(out)
    return out
