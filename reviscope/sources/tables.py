"""Typed scans of the raw tables and writes of derived tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reviscope.sources import schemas


#: Changes whenever derived tables would come out differently from the same inputs.
LOGIC = "3"


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: a Parquet file or folder named after the table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a raw table with its declared column types.

    The schema is given, never inferred, so a file with a drifted type fails
    here instead of deep inside a job.  Columns are read as nullable because
    raw files can break NOT NULL; the quality checks report those rows.
    """
    schema = schemas.relaxed(schemas.RAW_TABLES[name])
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key.  Rows that share a key are copies, so any one may stand for them."""
    return df.dropDuplicates([key])


class EventTables:
    """The raw tables of an event study, as read (repeats not yet removed).

    A table of ``data_dir`` is opened when it is first used, so a job needs only
    those that it reads.  ``given`` replaces tables by name.
    """

    NAMES = {"companies": "companies", "events": "guidance_events", "metrics": "guidance_metrics",
             "documents": "source_documents", "prices": "price_history", "benchmarks": "benchmark_history"}

    def __init__(self, spark: SparkSession | None = None, data_dir: str = "", **given: DataFrame):
        self._spark, self._data_dir = spark, data_dir
        self.__dict__.update(given)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "EventTables":
        return cls(spark, data_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise AttributeError(name)
        self.__dict__[name] = read_table(self._spark, self._data_dir, self.NAMES[name])
        return self.__dict__[name]


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Write a derived table as Parquet.

    ``sort_within`` orders rows inside each file so that Parquet min/max
    statistics let later range scans skip row groups.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (it leaves a ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Short hash of the path, size and date of every file of the input tables.

    Derived tables are stored under this hash, so changed inputs never reuse
    a table written from older ones.
    """
    parts = [LOGIC]
    for name in sorted(names):
        fs, hpath = _hadoop_path(spark, table_path(data_dir, name))
        files = fs.listFiles(hpath, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
        parts += sorted(found)
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def fresh_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """A new, never-used folder name under ``parent``.

    Jobs write each attempt into a fresh folder and never delete or
    overwrite an earlier one, so a reader never sees half of a run.
    """
    import time
    import uuid
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{parent.rstrip('/')}/{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def all_committed(spark: SparkSession, parent: str, prefix: str,
                  marker_table: str | None = None) -> list[str]:
    """The folders ``parent/prefix-*`` whose final table was committed, newest first.

    ``marker_table`` names the table a job writes last inside the folder;
    without it the folder itself must hold a committed table.
    """
    if not path_exists(spark, parent):
        return []
    fs, hpath = _hadoop_path(spark, parent)
    names = sorted((st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()), reverse=True)
    folders = [f"{parent.rstrip('/')}/{name}" for name in names if name.startswith(prefix + "-")]
    return [f for f in folders if is_committed(spark, f"{f}/{marker_table}" if marker_table else f)]


def latest_committed(spark: SparkSession, parent: str, prefix: str,
                     marker_table: str | None = None) -> str | None:
    """The newest of :func:`all_committed`, if there is one."""
    return next(iter(all_committed(spark, parent, prefix, marker_table)), None)
