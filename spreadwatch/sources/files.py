"""File-level helpers over the Hadoop FileSystem of the session.

Spark writers name their own part files; the landing layout needs exact
names. ``write_text_file_per_group`` writes each group's lines as one part
file in a staging folder it creates under the target root, then renames
every part into place and removes the staging folder. A target that
already exists (left by an earlier attempt of the same batch) is kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files moved into place at the same time.
PLACED_AT_ONCE = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports in ``_metadata``."""
    fs, hpath, _ = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Whether readers would see files in ``folder``; those of unfinished tasks are hidden."""
    fs, hpath, _ = _fs(spark, folder)
    return any(f.getPath().getName()[0] not in "._" for f in fs.listStatus(hpath))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    fs, hpath, jvm = _fs(spark, source)
    if not fs.rename(hpath, jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"could not move {source} to {target}")


def write_text_file_per_group(
    lines: DataFrame, group_col: str, root: str, relative_name: Callable[[str], str]
) -> DataFrame:
    """Write column ``value`` of ``lines`` as one text file per value of
    ``group_col`` at ``root/relative_name(group)``; return (file_name,
    records) for the files written. One task writes each group, so callers keep
    groups to the size of a file."""
    spark = lines.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    counted = lines.groupBy(group_col).agg(F.count(F.lit(1)).alias("records"))
    observed = {r[group_col]: r["records"] for r in counted.collect()}
    lines.repartition(group_col).write.partitionBy(group_col).text(staging)
    fs, _, jvm = _fs(spark, staging)

    def place(group) -> tuple[str, int] | None:
        folder = jvm.org.apache.hadoop.fs.Path(f"{staging}/{group_col}={group}")
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        name = relative_name(group)
        target = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
        if fs.exists(target):
            # An earlier attempt of the same batch already placed this file.
            return None
        fs.mkdirs(target.getParent())
        if not fs.rename(parts[0], target):
            raise RuntimeError(f"could not place landing file {name}")
        return name, int(observed[group])

    # Only names pass through here, many at a time: each takes a few calls to the file system.
    with ThreadPoolExecutor(PLACED_AT_ONCE) as threads:
        written = [file for file in threads.map(place, sorted(observed)) if file]
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return spark.createDataFrame(written, "file_name string, records bigint")
