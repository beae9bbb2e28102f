"""Incremental flatten and detection over the raw change feed.

The raw table is read as a stream of appended Parquet files, so each run
sees only rows appended since the consumer's checkpoint. Every non-empty
increment is flattened against the prices stored at that moment (restricted
to the increment's event-time span, so the anti-join does not grow with
history) and appended; detection then runs over the trailing hour of
*stored* prices, so a pair whose sides arrive in different increments is
still found once. Detection runs whenever the input increment is non-empty,
even if no price was new, so a crash between the two appends loses nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import detection, flatten
from ..operators.contracts import conform
from ..plans.core import insertable
from ..schemas import RAW_DDL
from ..sources.tables import append_by_day, read_by_day
from .sinks import batch_time, start, write_batch

Clock = Callable[[DataFrame], dt.datetime]


def raw_changes(spark: SparkSession, raw_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to the raw table since the consumer's last run."""
    reader = spark.readStream.schema(RAW_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_path)


def change_feed(changes: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver each raw row once: every micro-batch lands in its own folder, so
    a replayed batch finds its folder committed and adds nothing."""
    return start(changes.writeStream.foreachBatch(lambda df, bid: write_batch(df, sink, bid)), checkpoint, trigger)


def wall_clock(_: DataFrame) -> dt.datetime:
    return batch_time()


def latest_load_clock(batch: DataFrame) -> dt.datetime:
    """Replay clock: the latest load time in the increment."""
    return batch.agg(F.max("ingested_at")).first()[0] or batch_time()


def flatten_increment(spark: SparkSession, batch: DataFrame, prices_path: str, as_of: dt.datetime) -> int:
    """Append the increment's new price rows to ``prices_path``; return how many.

    Only stored days inside the increment's event-time span are read for the
    insert-only check, since the event time is part of the key.
    """
    mapped = flatten.unify_prices(batch).persist()
    try:
        span = mapped.agg(F.min("event_ts"), F.max("event_ts")).first()
        if span[0] is None:
            return 0
        existing = read_by_day(spark, prices_path, "prices", span[0], span[1])
        rows, _ = conform(insertable(mapped, existing, as_of), "prices", as_of)
        return _append_counted(rows, lambda df: append_by_day(df, prices_path, "prices"))
    finally:
        mapped.unpersist()


def detect_increment(
    spark: SparkSession,
    prices_path: str,
    opportunities_path: str,
    as_of: dt.datetime,
    pct: float = 0.05,
    tolerance_s: int = 60,
    lookback: dt.timedelta = detection.DEFAULT_LOOKBACK,
) -> int:
    """Append opportunities of the trailing window of stored prices that are
    not stored yet; return how many."""
    since = as_of - lookback
    window = read_by_day(spark, prices_path, "prices", since)
    existing = read_by_day(spark, opportunities_path, "opportunities", since)
    found = detection.detect_arbitrage(window, existing, as_of, pct, tolerance_s, lookback=None)
    rows, _ = conform(detection.with_opportunity_id(found), "opportunities", as_of)
    return _append_counted(rows, lambda df: append_by_day(df, opportunities_path, "opportunities"))


def _append_counted(rows: DataFrame, write) -> int:
    """Write ``rows`` and return how many were written, counted by an
    observation during the write itself rather than by a second pass."""
    seen = Observation()
    write(rows.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get.get("rows", 0))


def incremental_prices(
    changes: DataFrame,
    prices_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    run_log: str | None = None,
) -> StreamingQuery:
    """Flatten each non-empty increment into the prices table.

    ``trigger`` is e.g. ``{"processingTime": "1 minute"}`` for the live
    schedule or ``{"availableNow": True}`` to catch up and stop. Each run's
    counts (rows seen, rows inserted) go to ``run_log`` when given.
    """
    spark = changes.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        started = batch_time()
        batch = batch.persist()
        try:
            seen = batch.count()
            inserted = flatten_increment(spark, batch, prices_path, started)
        finally:
            batch.unpersist()
        if run_log:
            _log(spark, run_log, batch_id, "TASK_FLATTEN_TICKS", started, f"rows seen {seen}, inserted {inserted}")

    return start(changes.writeStream.foreachBatch(run), checkpoint, trigger)


def incremental_opportunities(
    changes: DataFrame,
    prices_path: str,
    opportunities_path: str,
    checkpoint: str,
    clock: Clock = wall_clock,
    pct: float = 0.05,
    trigger: dict | None = None,
    run_log: str | None = None,
) -> StreamingQuery:
    """Flatten each increment, then detect over the trailing hour of stored
    prices as of ``clock(increment)`` and append the new opportunities."""
    spark = changes.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            as_of = clock(batch)
            inserted = flatten_increment(spark, batch, prices_path, as_of)
        finally:
            batch.unpersist()
        found = detect_increment(spark, prices_path, opportunities_path, as_of, pct)
        if run_log:
            _log(spark, run_log, batch_id, "TASK_FLATTEN_TICKS", as_of, f"inserted {inserted}")
            _log(spark, run_log, batch_id, "TASK_DETECT_SPREADS", as_of, f"inserted {found}")

    return start(changes.writeStream.foreachBatch(run), checkpoint, trigger)


def _log(spark: SparkSession, run_log: str, batch_id: int, name: str, at: dt.datetime, text: str) -> None:
    row = spark.createDataFrame(
        [(name, "SUCCEEDED", at, text)], "name string, state string, scheduled_time timestamp_ntz, return_value string"
    )
    write_batch(row, f"{run_log.rstrip('/')}/task={name}", batch_id)
