"""Data-quality checks: the flat-table gate and the constraint audit of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviscope.sources.schemas import (MAX_LENGTH, METRIC_TYPES, NOT_NULL, REVISION_TYPES,
                                       SOURCE_TYPES)


class ValidationError(RuntimeError):
    """Raised when the flat analysis table fails a check."""


def validation_report(flat: DataFrame) -> DataFrame:
    """One row: row, event and metric counts, rows with a bad metric type, and ``passed``."""
    bad = F.col("metric_type").isNull() | ~F.col("metric_type").isin(*METRIC_TYPES)
    report = flat.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("event_id").alias("n_events"),
        F.countDistinct("metric_id").alias("n_metrics"),
        F.count(F.when(bad, 1)).alias("bad_metric_types"))
    return report.withColumn(
        "passed", (F.col("n_rows") > 0) & (F.col("n_events") > 0) & (F.col("bad_metric_types") == 0))


def require_valid(report: DataFrame) -> DataFrame:
    """Fail, naming the first failed check, unless the report row passed."""
    row = report.first()
    if row is None or not row["passed"]:
        if row is None or row["n_rows"] == 0:
            raise ValidationError("dataset is empty")
        if row["n_events"] == 0:
            raise ValidationError("no events found")
        raise ValidationError(f"unknown or missing metric types on {row['bad_metric_types']} rows")
    return report


FOREIGN_KEYS = (
    ("guidance_events", "company_id", "companies"),
    ("price_history", "company_id", "companies"),
    ("guidance_metrics", "event_id", "guidance_events"),
    ("source_documents", "event_id", "guidance_events"),
)
ENUMS = (
    ("guidance_events", "source_type", SOURCE_TYPES),
    ("guidance_metrics", "metric_type", METRIC_TYPES),
    ("guidance_metrics", "revision_type", REVISION_TYPES),
)


def _violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), F.col("id").alias("row_id"),
                     F.lit(1).cast("bigint").alias("n"))


def _row_rules(table: str) -> list[tuple[str, str, Column]]:
    """Rule, column and condition of everything in ``table`` that one row can break by itself."""
    rules = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL[table]]
    rules += [("enum", c, ~F.col(c).isin(*allowed)) for name, c, allowed in ENUMS if name == table]
    return rules + [("length", c, F.char_length(c) > n) for (name, c), n in MAX_LENGTH.items() if name == table]


def _table_violations(df: DataFrame, table: str) -> DataFrame:
    """Repeated ids and rows that break a rule, found in one pass with one row per id."""
    rules = _row_rules(table)
    ids = df.groupBy("id").agg(F.count(F.lit(1)).alias("times"), *[
        F.max(F.coalesce(broken, F.lit(False))).alias(f"broken_{i}") for i, (_, _, broken) in enumerate(rules)])

    def found(rule: str, column: str, n: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), n.cast("bigint").alias("n"))

    listed = F.array(F.when(F.col("times") > 1, found("primary_key", "id", F.col("times"))), *[
        F.when(F.col(f"broken_{i}"), found(rule, column, F.lit(1))) for i, (rule, column, _) in enumerate(rules)])
    return ids.select("id", F.explode(F.filter(listed, lambda v: v.isNotNull())).alias("v")).select(
        F.lit(table).alias("table_name"), "v.rule", "v.column_name", F.col("id").alias("row_id"), "v.n")


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of the declared key, unique, not-null, foreign-key, enum and
    length rules, on raw values.  One row per rule, column and offending id."""
    parts = [_table_violations(df, name) for name, df in tables.items()]
    tickers = tables["companies"].select("id", "ticker").where(F.col("ticker").isNotNull()).distinct()
    shared = tickers.groupBy("ticker").agg(F.count("id").alias("ids")).where(F.col("ids") > 1)
    parts.append(_violations(tickers.join(shared, "ticker", "left_semi").select("id").distinct(),
                             "companies", "unique", "ticker"))
    for child, column, parent in FOREIGN_KEYS:
        keys = tables[parent].select(F.col("id").alias(column)).distinct()
        orphans = (tables[child].where(F.col(column).isNotNull())
                   .join(keys, column, "left_anti").select("id").distinct())
        parts.append(_violations(orphans, child, "foreign_key", column))
    return reduce(DataFrame.unionByName, parts)
