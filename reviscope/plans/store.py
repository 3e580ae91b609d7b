"""Stored derived tables shared by many queries.

The flat analysis table is the input of every analytic and report.  It is
written once per set of inputs into the session's shared working folder and
read back by later queries, which open only the horizons they use.  A change to any
input file gives a new fingerprint and therefore a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviscope.operators.dataset import FLAT_COLUMNS
from reviscope.plans.event_study import flat_dataset_from_tables
from reviscope.session import workspace_dir
from reviscope.sources import schemas
from reviscope.sources.tables import (EventTables, fresh_dir, input_fingerprint,
                                      latest_committed, write_table)

FLAT_INPUTS = ["companies", "guidance_events", "guidance_metrics", "price_history",
               "benchmark_history"]


def stored_flat_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat analysis table of ``data_dir``, built and written on first use."""
    key = input_fingerprint(spark, data_dir, FLAT_INPUTS)
    parent = f"{workspace_dir(spark)}/flat_dataset"
    found = latest_committed(spark, parent, key)
    if found is None:
        found = fresh_dir(spark, parent, key)
        flat = flat_dataset_from_tables(EventTables.from_dir(spark, data_dir))
        write_table(flat, found, partition_by=["window_days"], sort_within=["window_days", "metric_id"])
    return spark.read.schema(flat_schema()).parquet(found).select(*FLAT_COLUMNS)


def flat_schema() -> T.StructType:
    """Columns of the flat table, typed as in the tables that they come from."""
    types = {f.name: f.dataType for table in (schemas.COMPANIES, schemas.GUIDANCE_EVENTS, schemas.GUIDANCE_METRICS,
                                              schemas.EVENT_WINDOWS) for f in table}
    return T.StructType([T.StructField(c, types["name" if c == "company_name" else c]) for c in FLAT_COLUMNS])
