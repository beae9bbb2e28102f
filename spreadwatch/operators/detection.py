"""Arbitrage detection: prices to the opportunities not yet stored.

Both sides of the band join are limited to the trailing lookback before the
join (a pair straddling the cutoff is not found), pairs reaching the
threshold are priced, one candidate is kept per logical key (the widest
spread, then the lowest candle price, since ``BTC-USD`` and ``BTC-EUR`` both
give ``BTC``), and keys already stored are dropped. The threshold is not part
of the key: a rerun with a lower threshold adds rows, a higher one removes none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.symbols import CANDLE_EXCHANGE, TICKER_EXCHANGE
from ..functions.timecols import ntz
from .matching import DEFAULT_PCT, DEFAULT_TOLERANCE_S, spread_candidates

OPPORTUNITY_KEY = ["base_symbol", "exchange_a", "exchange_b", "event_ts_a", "event_ts_b"]
OPPORTUNITY_COLUMNS = [
    "base_symbol",
    "exchange_a",
    "exchange_b",
    "price_a",
    "price_b",
    "spread_pct",
    "spread_abs",
    "event_ts_a",
    "event_ts_b",
    "ts_diff_seconds",
    "detected_at",
]
DEFAULT_LOOKBACK = dt.timedelta(hours=1)


def trailing(df: DataFrame, ts_col: str, as_of: dt.datetime, span: dt.timedelta) -> DataFrame:
    """Rows with ``ts_col >= as_of - span``: inclusive, with no upper bound.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    return df.filter(F.col(ts_col) >= ntz(as_of - span))


def widest_per_key(candidates: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """One candidate per logical key: greatest spread, then lowest candle price.

    Candidates without a spread are never chosen. ``also`` names further aggregates over
    all candidates of a key.
    """
    keyed = candidates.withColumn("exchange_a", F.lit(TICKER_EXCHANGE)).withColumn(
        "exchange_b", F.lit(CANDLE_EXCHANGE)
    )
    exact = F.try_divide(F.col("spread_abs").cast("double"), F.least("price_a", "price_b").cast("double"))
    order = F.when(F.col("spread_pct").isNotNull(), F.struct(-F.col("spread_pct"), -exact, F.col("price_b"), F.col("price_a")))
    chosen = F.min_by(F.struct("price_a", "price_b", "spread_pct", "spread_abs", "ts_diff_seconds"), order)
    more = [value.alias(name) for name, value in (also or {}).items()]
    return keyed.groupBy(*OPPORTUNITY_KEY).agg(chosen.alias("_c"), *more).select(
        *OPPORTUNITY_KEY,
        *[F.col(f"_c.{c}").alias(c) for c in ("price_a", "price_b", "spread_pct", "spread_abs", "ts_diff_seconds")],
        *(also or {}),
    )


def not_yet_stored(best: DataFrame, existing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Opportunities whose key is absent from ``existing``, detected at ``as_of``."""
    fresh = best.join(existing.select(*OPPORTUNITY_KEY), on=OPPORTUNITY_KEY, how="left_anti")
    return fresh.withColumn("detected_at", ntz(as_of)).select(*OPPORTUNITY_COLUMNS)


def detect_arbitrage(
    prices: DataFrame,
    existing: DataFrame,
    as_of: dt.datetime,
    pct: float = DEFAULT_PCT,
    tolerance_s: int = DEFAULT_TOLERANCE_S,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Opportunities to insert, in the stored column order (without id).

    ``lookback=None`` pairs the whole history (a backfill).
    """
    window = prices if lookback is None else trailing(prices, "event_ts", as_of, lookback)
    return not_yet_stored(widest_per_key(spread_candidates(window, pct, tolerance_s)), existing, as_of)


def with_opportunity_id(opps: DataFrame) -> DataFrame:
    """Add a surrogate id derived from the logical key, so a replay of the same
    detection gives the same ids."""
    return opps.withColumn("id", F.xxhash64(*OPPORTUNITY_KEY)).select("id", *OPPORTUNITY_COLUMNS)
