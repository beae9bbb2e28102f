"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the session's checkpoint folder and
    read it from there: for large results that several steps use, as the columns
    compress far better than checkpointed rows. The files stay until the folder is cleared.
    """
    path = f"{work_dir(df.sparkSession, 'table')}/data"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
