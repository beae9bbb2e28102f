"""Newest observation per group, computed as a mergeable aggregate.

A ``row_number`` window would send a whole asset's history to one task. A
struct minimum over (negated event time, symbol, close) combines map-side, so
each task only forwards its own newest row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.symbols import CANDLE_EXCHANGE, TICKER_EXCHANGE, base_symbol
from ..functions.timecols import epoch_micros


def latest_per_asset(prices: DataFrame) -> DataFrame:
    """Newest price row per (exchange, base_symbol) over all history.

    Ties on event_ts go to the lowest symbol, then the lowest close.
    Output: base_symbol, exchange, symbol, close_price, event_ts.
    """
    keyed = prices.select(
        base_symbol(F.col("exchange"), F.col("symbol")).alias("base_symbol"),
        "exchange",
        "symbol",
        "close_price",
        "event_ts",
    ).filter(F.col("base_symbol").isNotNull())
    order = F.struct(-epoch_micros(F.col("event_ts")), F.col("symbol"), F.col("close_price"))
    newest = F.min_by(F.struct("symbol", "close_price", "event_ts"), order).alias("_n")
    return keyed.groupBy("base_symbol", "exchange").agg(newest).select(
        "base_symbol", "exchange", "_n.symbol", "_n.close_price", "_n.event_ts"
    )


def side_by_side(latest: DataFrame, value: str, a_name: str, b_name: str) -> DataFrame:
    """One row per base asset with ``value`` of the ticker and candle exchange
    in two columns (NULL where the asset is absent on that exchange)."""
    return latest.groupBy("base_symbol").agg(
        F.max(F.when(F.col("exchange") == F.lit(TICKER_EXCHANGE), F.col(value))).alias(a_name),
        F.max(F.when(F.col("exchange") == F.lit(CANDLE_EXCHANGE), F.col(value))).alias(b_name),
    )
