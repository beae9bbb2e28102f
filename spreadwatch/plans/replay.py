"""Replays of the live schedule over history, as single distributed jobs.

Rather than looping over minutes, each replay computes in closed form the
batch (or minute) in which a row or pair would first have been processed,
and aggregates on that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import epoch_micros, from_epoch_micros, truncate
from ..operators import detection, flatten, matching
from ..session import pin_utc
from ..sources.tables import read_table

MINUTE_US = 60_000_000


def replay_flatten_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which observation the first-write rule kept when raw rows were
    flattened in load-minute batches, in arrival order.

    A key goes to the earliest batch holding a valid row for it (the batch of
    rows without a load time comes last); within that batch the row with the
    lowest (fetched_at, raw id) wins; keys already stored are skipped.
    """
    pin_utc(spark)
    raw = read_table(spark, tables_dir, "market_ticks_raw")
    prices = read_table(spark, tables_dir, "prices")
    minute = truncate(F.col("ingested_at"), "minute")
    carry = ("ingested_at",)
    with_batch = flatten.price_rows(flatten.mapped_rows(raw, carry), carry).withColumn("batch_minute", minute)
    order = F.struct(
        F.col("batch_minute").isNull(), "batch_minute", "fetched_at", "source_row_id", *flatten.PRICE_VALUES
    )
    first = with_batch.groupBy(*flatten.PRICE_KEY).agg(F.min(order).alias("_f"))
    fresh = first.join(prices.select(*flatten.PRICE_KEY), on=flatten.PRICE_KEY, how="left_anti")
    return fresh.select(
        *flatten.PRICE_KEY,
        *[F.col(f"_f.{c}").alias(c) for c in flatten.PRICE_VALUES],
        F.col("_f.fetched_at").alias("fetched_at"),
        F.col("_f.source_row_id").alias("source_row_id"),
        F.col("_f.batch_minute").alias("batch_minute"),
    )


def replay_detection_by_arrival(
    spark: SparkSession,
    tables_dir: str,
    pct: float = matching.DEFAULT_PCT,
    tolerance_s: int = matching.DEFAULT_TOLERANCE_S,
    lookback: dt.timedelta = detection.DEFAULT_LOOKBACK,
) -> DataFrame:
    """Each gap the minute-by-minute trailing-window detection would have
    found, with the minute it was first found.

    A pair is visible from the first whole minute at or after both insert
    times (a missing insert time counts as always visible; with both
    missing, the first minute after both observations) and stays in the
    window until the earlier observation is older than the lookback.
    """
    pin_utc(spark)
    prices = read_table(spark, tables_dir, "prices")
    keyed = prices.withColumn("_ins", epoch_micros(F.col("inserted_at")))
    return _replay_from_pairs(keyed, pct, tolerance_s, lookback)


def _replay_from_pairs(keyed: DataFrame, pct, tolerance_s: int, lookback: dt.timedelta) -> DataFrame:
    side_cols = ["symbol", "exchange", "event_ts", "close_price", "_ins"]
    prices = keyed.select(*side_cols).withColumnRenamed("_ins", "inserted_us")
    # The band join keeps the whole side rows when they travel as extra columns.
    a = prices.filter(F.col("exchange") == F.lit("binance")).withColumn("ins", F.col("inserted_us"))
    b = prices.filter(F.col("exchange") == F.lit("coinbase")).withColumn("ins", F.col("inserted_us"))
    pairs = matching.match_sides(a, b, tolerance_s, extra=["ins"])
    priced = matching.above_threshold(matching.priced_pairs(pairs), pct)
    event_a, event_b = epoch_micros(F.col("event_ts_a")), epoch_micros(F.col("event_ts_b"))
    visible = F.greatest(F.col("ins_a"), F.col("ins_b"))
    visible = F.coalesce(visible, F.greatest(event_a, event_b))
    first_minute = F.ceil(visible / F.lit(MINUTE_US)) * F.lit(MINUTE_US)
    deadline = F.least(event_a, event_b) + F.lit(int(lookback.total_seconds() * 1_000_000))
    found = priced.withColumn("_t", first_minute).filter(F.col("_t") <= deadline)
    order = F.struct(-F.col("spread_pct"), F.col("price_b"), F.col("price_a"), F.col("_t"))
    best = found.groupBy("base_symbol", "event_ts_a", "event_ts_b").agg(
        F.min_by(F.struct("price_a", "price_b", "spread_pct", "_t"), order).alias("_c")
    )
    return best.select(
        "base_symbol",
        "event_ts_a",
        "event_ts_b",
        "_c.price_a",
        "_c.price_b",
        "_c.spread_pct",
        from_epoch_micros(F.col("_c._t")).alias("first_detected_at"),
    )
