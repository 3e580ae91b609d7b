"""Conforming of free-text columns and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviscope.sources.schemas import SOURCE_TYPES


def blank_to_null(text: Column) -> Column:
    """Trimmed text, NULL when nothing is left."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def conform_ticker(ticker: Column) -> Column:
    """Ticker without outer white space, in upper case."""
    return F.upper(F.trim(ticker))


def conform_sector(sector: Column) -> Column:
    """Sector trimmed, each word capitalised and the rest lower case; blank is NULL."""
    return F.initcap(blank_to_null(sector))


def conform_source_type(source_type: Column) -> Column:
    """The declared source type that the text names, ignoring case, outer spaces and
    spaces written for underscores; NULL when it names none."""
    key = F.regexp_replace(F.lower(F.trim(source_type)), " ", "_")
    out = F.lit(None).cast("string")
    for value in reversed(SOURCE_TYPES):
        out = F.when(key == value.lower(), F.lit(value)).otherwise(out)
    return out


def title_label(value: Column) -> Column:
    """Display label: underscores become spaces, each word capitalised."""
    return F.initcap(F.regexp_replace(value, "_", " "))
