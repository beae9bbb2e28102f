"""The normalization and detection jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import ntz
from ..operators import detection, flatten, matching
from ..session import pin_utc
from ..sources.tables import latest, read_table

CANDIDATE_COLUMNS = [
    "symbol",
    "exchange",
    "event_ts",
    *flatten.PRICE_VALUES,
    "fetched_at",
    "source_row_id",
]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "market_ticks_raw")


def flatten_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid ticker row as a price row observed at its fetch time."""
    return flatten.flatten_tickers(_raw(spark, tables_dir))


def flatten_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid candle row as a price row observed at its epoch start."""
    return flatten.flatten_candles(_raw(spark, tables_dir))


def unify_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker and candle price rows as one stream, repeats kept."""
    return flatten.unify_prices(_raw(spark, tables_dir))


def flatten_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exchange rows that cannot become price rows, with the first broken rule."""
    return flatten.rejected_rows(flatten.mapped_rows(_raw(spark, tables_dir)))


def new_price_rows(raw: DataFrame, existing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The price rows one flatten run inserts: first write per key, keys
    already stored dropped, stamped with the run time."""
    return insertable(flatten.unify_prices(raw), existing, as_of)


def insertable(price_rows: DataFrame, existing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``new_price_rows`` for rows already mapped by ``flatten.unify_prices``."""
    candidates = flatten.first_writes(price_rows)
    fresh = flatten.not_yet_stored(candidates, existing)
    return fresh.select(*CANDIDATE_COLUMNS, ntz(as_of).alias("inserted_at"))


def flatten_market_ticks(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Price rows not yet stored, first write wins per (symbol, exchange, event_ts).

    ``as_of`` is the run time written to ``inserted_at``; by default the latest
    load time in the raw table.
    """
    raw = _raw(spark, tables_dir)
    prices = read_table(spark, tables_dir, "prices")
    if as_of is None:
        as_of = latest(raw, "ingested_at")
    return new_price_rows(raw, prices, as_of)


def flatten_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row for a flatten run: seen, valid, rejected, keys, inserted."""
    raw = _raw(spark, tables_dir)
    prices = read_table(spark, tables_dir, "prices")
    valid = F.col("reason").isNull()
    # Rejected rows share one key of nulls, so a single pass over raw counts rows and keys.
    observed = flatten.mapped_rows(raw).select(*[F.when(valid, F.col(c)).alias(c) for c in flatten.PRICE_KEY], valid.alias("valid"))
    stored = prices.select(*flatten.PRICE_KEY, F.lit(None).cast("boolean").alias("valid"))
    keys = observed.union(stored).groupBy(*flatten.PRICE_KEY).agg(
        F.count("valid").alias("seen"), F.count_if("valid").alias("valid"), F.count_if(F.col("valid").isNull()).alias("stored")
    )
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return keys.agg(
        total("seen").alias("seen"),
        total("valid").alias("valid"),
        total(F.col("seen") - F.col("valid")).alias("rejected"),
        F.count_if(F.col("valid") > 0).alias("keys"),
        F.count_if((F.col("valid") > 0) & (F.col("stored") == 0)).alias("inserted"),
    )


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "prices")


def match_quotes(spark: SparkSession, tables_dir: str, tolerance_s: int = 60) -> DataFrame:
    """Every binance/coinbase pair of one base asset within the tolerance."""
    return matching.match_quotes(_prices(spark, tables_dir), tolerance_s)


def spread_candidates(spark: SparkSession, tables_dir: str, pct: float = 0.05, tolerance_s: int = 60) -> DataFrame:
    """Matched pairs whose gap reaches the threshold, before the stored check."""
    return matching.spread_candidates(_prices(spark, tables_dir), pct, tolerance_s)


def detect_arbitrage(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | None = None,
    pct: float = 0.05,
    tolerance_s: int = 60,
    lookback: dt.timedelta | None = detection.DEFAULT_LOOKBACK,
) -> DataFrame:
    """New cross-exchange gaps over the trailing hour (by default) of prices.

    ``as_of`` defaults to the latest event time in prices.
    """
    prices = _prices(spark, tables_dir)
    existing = read_table(spark, tables_dir, "opportunities")
    if as_of is None:
        as_of = latest(prices, "event_ts")
    if as_of is None:
        as_of = dt.datetime(1970, 1, 1)
    return detection.detect_arbitrage(prices, existing, as_of, pct, tolerance_s, lookback)


def detect_arbitrage_backfill(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, pct: float = 0.05, tolerance_s: int = 60
) -> DataFrame:
    """New cross-exchange gaps over the whole price history."""
    return detect_arbitrage(spark, tables_dir, as_of, pct, tolerance_s, lookback=None)
