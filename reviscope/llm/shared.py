"""Helpers shared by the document operators."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviscope.session import workspace_dir

#: Byte-wise lower case of A-Z; other bytes, those of non-ASCII letters included, stay.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared working folder and read it back.

    This cuts the lineage: work done so far is not repeated by later steps or
    when an executor is lost.  Each value of the columns ``by`` gets its own folder.
    """
    path = f"{workspace_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=by or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts of an Arrow string column as UTF-8 bytes; null gives an empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def with_key(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its rows apart, and that column's name.

    The key is made of id and text, so rows with null or repeated ids have their own
    keys; rows equal in both have one key and count as one document.
    """
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))), name
