"""Session settings the jobs rely on.

All stored times are zone-less UTC wall-clock values (``timestamp_ntz``). The
column functions avoid the session zone where they can, and every job also
pins the session zone to UTC so that formatting and parsing agree with the
stored values whatever zone the caller's session was started with.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make UTC the session time zone and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="spreadwatch-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared checkpoint
    folder, so a plan that reads it in several branches computes it once and
    a lost executor does not recompute it from the raw input."""
    _checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for checkpoints, stream sinks and lineage cuts.

    The folder lives under the shared directory named by ``spark.checkpoint.dir``
    so that every executor can reach it. Only when the session names none (a
    local session in a test or on a laptop) is a directory created and set.
    """
    base = _checkpoint_base(spark)
    path = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
