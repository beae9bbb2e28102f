"""Reading and appending the stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import day_of
from ..schemas import TABLE_DDL, schema

# Tables the jobs append to are partitioned by the day of this event time, so
# that time-window reads prune whole days instead of listing all history.
DAY_PARTITIONS = {"prices": "event_ts", "opportunities": "event_ts_a"}
DAY_COLUMN = "event_day"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema (no inference)."""
    return spark.read.schema(schema(name)).parquet(table_path(tables_dir, name))


def latest(df: DataFrame, column: str):
    """Greatest value of ``column``: one scalar aggregate, so that time windows
    relative to it become literals that reach the Parquet scan."""
    return df.agg(F.max(column)).first()[0]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append_by_day(df: DataFrame, path: str, table: str) -> None:
    """Append rows of ``table`` to ``path``, partitioned by event day."""
    ts = DAY_PARTITIONS[table]
    df.withColumn(DAY_COLUMN, day_of(F.col(ts))).write.mode("append").partitionBy(DAY_COLUMN).parquet(path)


def read_by_day(spark: SparkSession, path: str, table: str, since=None, until=None) -> DataFrame:
    """Stored rows of ``table`` at ``path`` (written by ``append_by_day``)
    whose event time lies in [since, until]; either bound may be open. The
    day predicate prunes partitions; the time predicate reaches row groups."""
    ddl = TABLE_DDL[table]
    if not _exists(spark, path):
        return spark.createDataFrame([], ddl)
    ts = F.col(DAY_PARTITIONS[table])
    df = spark.read.schema(f"{ddl}, {DAY_COLUMN} date").parquet(path)
    if since is not None:
        df = df.filter((F.col(DAY_COLUMN) >= F.lit(since.date())) & (ts >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")))
    if until is not None:
        df = df.filter((F.col(DAY_COLUMN) <= F.lit(until.date())) & (ts <= F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz")))
    return df.select(*schema(table).names)
