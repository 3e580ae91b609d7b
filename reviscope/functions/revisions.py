"""Expressions that normalise and classify a guidance revision.

Values are exact decimals.  Literals are decimals too, so that a comparison
such as ``new > prior * 1.005`` never falls back to binary floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RAISE_FACTOR = Decimal("1.005")
"""A new value above prior x 1.005 is a raise."""

LOWER_FACTOR = Decimal("0.995")
"""A new value below prior x 0.995 is a cut."""


def range_midpoint(value: Column, low: Column, high: Column) -> Column:
    """The value, or the mean of both range bounds when the value is missing.

    The result keeps full precision (one more decimal place than the
    inputs); rounding to the stored scale happens once, on output.
    """
    return F.coalesce(value.cast("decimal(23,6)"),
                      (low + high) / F.lit(Decimal(2)))


def classify_revision(prior: Column, new: Column) -> Column:
    """'raised', 'lowered' or 'reaffirmed'; NULL when either value is missing.

    The band is relative to the signed prior, so with a negative prior it
    inverts: an unchanged negative value counts as raised.
    """
    return (
        F.when(prior.isNull() | new.isNull(), F.lit(None).cast("string"))
        .when(new > prior * F.lit(RAISE_FACTOR), "raised")
        .when(new < prior * F.lit(LOWER_FACTOR), "lowered")
        .otherwise("reaffirmed")
    )


def percent_change(prior: Column, new: Column) -> Column:
    """(new - prior) / |prior| x 100, rounded once, half away from zero, to 4 places.

    NULL when prior is 0 or a value is missing.  The quotient is taken in whole
    ten-thousandths, so no digit is lost before it is rounded.
    """
    size = F.abs(prior)
    doubled = F.abs(new - prior) * F.lit(Decimal(2_000_000)) + size
    whole = (doubled - doubled % (size * 2)) / (size * 2)
    return F.when(size != 0, F.signum(new - prior).cast("int") * whole * F.lit(Decimal("0.0001"))
                  ).cast("decimal(38,4)")


def positive_revision(revision_type: Column) -> Column:
    """True for a raise or a new guidance, false for other types, NULL for NULL."""
    return revision_type.isin("raised", "initiated")


def conform_label(label: Column) -> Column:
    """Enum text as stored: outer white space removed, lower case."""
    return F.lower(F.trim(label))


def default_unit(unit: Column, metric_type: Column) -> Column:
    """The unit as given, else the one implied by the metric type."""
    given = F.trim(unit)
    kind = conform_label(metric_type)
    implied = (F.when(kind == "revenue", "billions")
               .when(kind == "eps", "dollars")
               .otherwise("percent"))
    return F.when(given.isNotNull() & (given != ""), given).otherwise(implied)
