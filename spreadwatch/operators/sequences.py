"""Ordered-neighbour operators over long histories: previous row, gaps, runs.

A window partitioned by symbol alone would send an asset's whole history
to one task. Here each history is cut into time chunks (an hour by
default): the window runs per (group, chunk), and the first row of a chunk
takes its predecessor from the last row of the nearest earlier chunk,
found in a small per-chunk summary. Work per task is bounded by the chunk,
not by the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import truncate

DEFAULT_CHUNK = "hour"


def previous_values(
    df: DataFrame,
    groups: list[str],
    time_col: str,
    tiebreak: list[str],
    values: list[str],
    chunk: str = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value of the row just
    before, ordered by ``time_col`` then ``tiebreak``, within ``groups``.
    The first row of a group gets NULLs."""
    order = [F.col(time_col), *[F.col(c) for c in tiebreak]]
    d = df.withColumn("_chunk", truncate(F.col(time_col), chunk))
    w = Window.partitionBy(*groups, "_chunk").orderBy(*order)
    d = d.withColumn("_first_in_chunk", F.row_number().over(w) == 1)
    for v in values:
        d = d.withColumn(f"_lag_{v}", F.lag(v).over(w))
    last = d.groupBy(*groups, "_chunk").agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    )
    carry = last.select(
        *groups, "_chunk", F.lag("_last").over(Window.partitionBy(*groups).orderBy("_chunk")).alias("_carry")
    )
    d = d.join(carry, on=[*groups, "_chunk"], how="left")
    out = d
    for v in values:
        out = out.withColumn(
            f"prev_{v}", F.when(F.col("_first_in_chunk"), F.col(f"_carry.{v}")).otherwise(F.col(f"_lag_{v}"))
        )
    return out.drop("_chunk", "_first_in_chunk", "_carry", *[f"_lag_{v}" for v in values])


def runs(
    times: DataFrame,
    groups: list[str],
    time_col: str,
    starts: Column,
    chunk: str = DEFAULT_CHUNK,
) -> DataFrame:
    """Label each row with the start of its run.

    ``starts`` marks the rows that open a run (it may use ``prev_*``
    columns). Each row's run start is the latest start at or before it in
    its group, found per chunk and carried across chunks like
    ``previous_values``. Adds column ``run_start``.
    """
    d = times.withColumn("_start", F.when(starts, F.col(time_col))).withColumn(
        "_chunk", truncate(F.col(time_col), chunk)
    )
    w = Window.partitionBy(*groups, "_chunk").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_within", F.max("_start").over(w))
    per_chunk = d.groupBy(*groups, "_chunk").agg(F.max("_start").alias("_chunk_start"))
    wc = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*groups, "_chunk", F.max("_chunk_start").over(wc).alias("_carried"))
    d = d.join(carry, on=[*groups, "_chunk"], how="left")
    return d.withColumn("run_start", F.coalesce("_within", "_carried")).drop(
        "_start", "_chunk", "_within", "_carried"
    )
