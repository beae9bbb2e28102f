"""A table that a stream appends to in small increments, merged while the stream runs.

Increments are numbered from 0. Ten of them (``fanout``) are merged into a segment, ten segments into a
larger one, and so on. Each is written once, under a name that follows from the increments it
covers, and nothing is taken away: readers put the table together from the largest segments that are
complete, so they see every row once at any moment, and the files they read grow with the rows
and only by the logarithm of the increments. A merge broken off midway is simply done again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.timecols import day_of, ntz
from ..operators import flatten
from ..operators.contracts import conform
from ..plans.core import insertable
from ..schemas import PRICES_DDL
from ..sources.files import exists
from .sinks import BATCH_COLUMN, batch_time, start, write_batch

FANOUT = 10
#: Sizes of segments looked for: increments, tens, hundreds and so on.
LEVELS = 10


def _sink(root: str, level: int) -> str:
    return f"{root.rstrip('/')}/level={level}"


def _path(root: str, level: int, number: int) -> str:
    return f"{_sink(root, level)}/{BATCH_COLUMN}={number}"


def segments(spark: SparkSession, root: str, fanout: int = FANOUT) -> list[str]:
    """The fewest complete folders that together hold every increment once."""
    found, at = [], 0
    while True:
        starting = [(level, at // fanout**level) for level in range(LEVELS, -1, -1) if at % fanout**level == 0]
        largest = next((s for s in starting if exists(spark, f"{_path(root, *s)}/_SUCCESS")), None)
        if largest is None:
            return found
        found.append(_path(root, *largest))
        at += fanout ** largest[0]


def read_segments(spark: SparkSession, root: str, ddl: str | StructType, fanout: int = FANOUT) -> DataFrame:
    """All rows appended so far."""
    folders = segments(spark, root, fanout)
    return spark.read.schema(ddl).parquet(*folders) if folders else spark.createDataFrame([], ddl)


def append_increment(rows: DataFrame, root: str, number: int) -> None:
    write_batch(rows, _sink(root, 0), number)


def merge_segments(
    spark: SparkSession,
    root: str,
    ddl: str | StructType,
    increments: int,
    combine: Callable[[DataFrame], DataFrame],
    fanout: int = FANOUT,
) -> None:
    """Merge what the first ``increments`` increments have completed. ``combine`` gives the rows of a segment
    from those of its parts: all of them in a better order, or fewer where later rows supersede earlier ones."""
    level = 1
    while increments % fanout**level == 0:
        number = increments // fanout**level - 1
        parts = [_path(root, level - 1, number * fanout + k) for k in range(fanout)]
        write_batch(combine(spark.read.schema(ddl).parquet(*parts)), _sink(root, level), number)
        level += 1


def _by_time(prices: DataFrame) -> DataFrame:
    return prices.repartitionByRange("event_ts").sortWithinPartitions("event_ts")


def merged_prices(
    changes: DataFrame, stored: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, fanout: int = FANOUT
) -> StreamingQuery:
    """Flatten raw rows as they are appended into price rows that neither ``stored`` nor the segments in
    ``root`` hold, and merge the segments on the way."""
    spark = changes.sparkSession

    def append(batch: DataFrame, batch_id: int, as_of: dt.datetime) -> None:
        found = flatten.unify_prices(batch).persist()
        try:
            first, last = found.agg(F.min("event_ts"), F.max("event_ts")).first()
            known = stored.unionByName(read_segments(spark, root, PRICES_DDL, fanout))
            known = known.filter(F.col("event_ts").between(ntz(first), ntz(last)))
            append_increment(conform(insertable(found, known, as_of), "prices", as_of)[0], root, batch_id)
        finally:
            found.unpersist()

    def run(batch: DataFrame, batch_id: int) -> None:
        # An increment without new prices is written too, so that numbers have no gaps.
        if not exists(spark, f"{_path(root, 0, batch_id)}/_SUCCESS"):
            append(batch, batch_id, batch_time())
        merge_segments(spark, root, PRICES_DDL, batch_id + 1, _by_time, fanout)

    return start(changes.writeStream.foreachBatch(run), checkpoint, trigger)


def price_counts(stored: DataFrame, appended: DataFrame) -> DataFrame:
    """Per day and exchange the price rows, those that were appended, and the distinct keys."""
    both = stored.withColumn("_new", F.lit(0)).unionByName(appended.withColumn("_new", F.lit(1)))
    keys = both.groupBy(day_of(F.col("event_ts")).alias("day"), "exchange", "symbol", "event_ts").agg(
        F.count("*").alias("rows"), F.sum("_new").alias("added")
    )
    return keys.groupBy("day", "exchange").agg(
        F.sum("rows").alias("rows"), F.sum("added").alias("added"), F.count("*").alias("keys")
    )
