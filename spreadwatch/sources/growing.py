"""Tables that grow by numbered runs on top of a first version.

Every run adds one folder to each table it writes, once: a folder appears complete or not
at all, and a repeated run leaves those in place alone. A table is its first version, which is
never written to, and all folders added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLE_DDL, schema
from ..streaming.sinks import BATCH_COLUMN, write_batch
from .files import exists
from .tables import read_table


class GrowingTables:
    """Tables below ``root``; those of the library's schema may start from ``first_dir``."""

    def __init__(self, spark: SparkSession, root: str, first_dir: str | None = None):
        self.spark, self.root, self.first_dir = spark, root.rstrip("/"), first_dir

    def first(self, table: str) -> DataFrame:
        """The version that the first run starts from."""
        if self.first_dir is None:
            return self.spark.createDataFrame([], TABLE_DDL[table])
        return read_table(self.spark, self.first_dir, table)

    def added(self, table: str, ddl: str | None = None, run: int | None = None, before: int | None = None) -> DataFrame:
        """Rows added by ``run``, by the runs before ``before``, or by all."""
        columns = ddl or TABLE_DDL[table]
        if not exists(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], columns)
        rows = self.spark.read.schema(f"{columns}, {BATCH_COLUMN} bigint").parquet(f"{self.root}/{table}")
        if run is not None:
            rows = rows.filter(F.col(BATCH_COLUMN) == run)
        if before is not None:
            rows = rows.filter(F.col(BATCH_COLUMN) < before)
        return rows.drop(BATCH_COLUMN)

    def read(self, table: str, before: int | None = None) -> DataFrame:
        """The table as it stands, or stood before a run."""
        return self.first(table).select(*schema(table).names).union(self.added(table, before=before))

    def has(self, table: str, run: int) -> bool:
        """Whether ``run`` has added its folder to ``table``."""
        return exists(self.spark, f"{self.root}/{table}/{BATCH_COLUMN}={run}/_SUCCESS")

    def add(self, rows: DataFrame, table: str, run: int) -> None:
        write_batch(rows, f"{self.root}/{table}", run)
