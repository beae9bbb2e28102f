"""Running totals over groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, group: str, order: str, value: Column, name: str, rows: int, totals: DataFrame | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its
    ``group`` (null is a group too), in the order of the column ``order``.

    ``order`` must hold well-spread 64-bit hashes. Their range is cut into about
    sqrt(``rows``) chunks, so a group holding a third of all rows is summed by
    many tasks: chunk totals first, then the rows inside each chunk. The totals are
    taken from ``totals``, a materialized copy of the columns used here, or
    from ``df`` itself.
    """
    bits = max(1, math.ceil(math.log2(max(rows, 1)) / 2))
    # One key without nulls for the join and the window, so that both share a shuffle.
    name_of = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    chunked = {"_group": name_of, "_chunk": F.shiftrightunsigned(order, 64 - bits), "_value": value}
    totals, df = (totals or df).withColumns(chunked), df.withColumns(chunked)
    before = Window.partitionBy("_group").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    heads = (
        totals.groupBy("_group", "_chunk")
        .agg(F.sum("_value").alias("_total"))
        .withColumn("_head", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .drop("_total")
    )
    inside = Window.partitionBy("_group", "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(heads, ["_group", "_chunk"])
        .withColumn(name, F.col("_head") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_group", "_chunk", "_value", "_head")
    )
