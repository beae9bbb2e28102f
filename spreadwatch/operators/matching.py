"""Cross-exchange quote matching: a band join on time.

Every ticker observation is paired with every candle observation of the same
base asset whose whole epoch seconds are at most ``tolerance_s`` apart. It is
a band join, not an as-of join: all pairs are kept.

Joining on the base symbol alone would leave a handful of hot keys comparing
all pairs of their whole history. Instead each side gets a time bucket of
``w = max(tolerance_s, 1)`` seconds; the ticker side is copied into every
bucket its tolerance band touches (at most three), and the join key is
(base_symbol, bucket) followed by the exact band test. Each candle has one
bucket and each ticker's buckets are distinct, so every pair appears once
without a ``distinct``. Keys now spread over time, so no task holds a whole
asset, and adaptive execution can split a bucket that is still too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.spread import priceable, reaches, spread_abs, spread_pct
from ..functions.symbols import CANDLE_EXCHANGE, TICKER_EXCHANGE, base_symbol
from ..functions.timecols import epoch_seconds

DEFAULT_TOLERANCE_S = 60
DEFAULT_PCT = 0.05


def with_base_symbol(prices: DataFrame) -> DataFrame:
    return prices.withColumn("base_symbol", base_symbol(F.col("exchange"), F.col("symbol")))


def _side(prices: DataFrame, exchange: str, suffix: str, extra: list[str]) -> DataFrame:
    side = prices.filter(F.col("exchange") == F.lit(exchange))
    side = side.select(
        base_symbol(F.col("exchange"), F.col("symbol")).alias("base_symbol"),
        F.col("symbol").alias(f"symbol_{suffix}"),
        F.col("event_ts").alias(f"event_ts_{suffix}"),
        F.col("close_price").alias(f"price_{suffix}"),
        epoch_seconds(F.col("event_ts")).alias(f"sec_{suffix}"),
        *[F.col(c).alias(f"{c}_{suffix}") for c in extra],
    )
    return side.filter(F.col("base_symbol").isNotNull())


def match_quotes(prices: DataFrame, tolerance_s: int = DEFAULT_TOLERANCE_S) -> DataFrame:
    """All (ticker, candle) pairs of one base asset within ``tolerance_s``.

    Output: base_symbol, symbol_a, symbol_b, event_ts_a, event_ts_b, price_a,
    price_b, ts_diff_seconds (int). Repeated price rows give repeated pairs.
    """
    return match_sides(prices, prices, tolerance_s)


def match_sides(
    tickers: DataFrame, candles: DataFrame, tolerance_s: int = DEFAULT_TOLERANCE_S, extra: list[str] | None = None
) -> DataFrame:
    """``match_quotes`` with the two sides given separately; columns named in
    ``extra`` travel along as ``<name>_a`` and ``<name>_b``."""
    extra = extra or []
    t = int(tolerance_s)
    w = max(t, 1)
    a = _side(tickers, TICKER_EXCHANGE, "a", extra)
    a = a.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor((F.col("sec_a") - t) / w), F.floor((F.col("sec_a") + t) / w))),
    )
    b = _side(candles, CANDLE_EXCHANGE, "b", extra).withColumn("bucket", F.floor(F.col("sec_b") / w))
    pairs = a.join(b, on=["base_symbol", "bucket"], how="inner")
    gap = F.abs(F.col("sec_a") - F.col("sec_b"))
    return pairs.filter(gap <= F.lit(t)).select(
        "base_symbol",
        "symbol_a",
        "symbol_b",
        "event_ts_a",
        "event_ts_b",
        "price_a",
        "price_b",
        gap.cast("int").alias("ts_diff_seconds"),
        *[f"{c}_{s}" for c in extra for s in ("a", "b")],
    )


def priced_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with both prices positive and a storable spread, with spread_abs
    and spread_pct added."""
    a, b = F.col("price_a"), F.col("price_b")
    return pairs.filter(priceable(a, b)).withColumn("spread_abs", spread_abs(a, b).cast("decimal(28,12)")).withColumn(
        "spread_pct", spread_pct(a, b)
    )


def above_threshold(pairs: DataFrame, pct: float = DEFAULT_PCT) -> DataFrame:
    """Pairs whose gap reaches ``pct`` percent, compared exactly before rounding."""
    return pairs.filter(reaches(F.col("price_a"), F.col("price_b"), pct))


def spread_candidates(
    prices: DataFrame, pct: float = DEFAULT_PCT, tolerance_s: int = DEFAULT_TOLERANCE_S
) -> DataFrame:
    """Matched pairs that reach the threshold, priced.

    Output: base_symbol, event_ts_a, event_ts_b, price_a, price_b, spread_abs,
    spread_pct, ts_diff_seconds (decimal(10,2)).
    """
    pairs = above_threshold(priced_pairs(match_quotes(prices, tolerance_s)), pct)
    return pairs.select(
        "base_symbol",
        "event_ts_a",
        "event_ts_b",
        "price_a",
        "price_b",
        "spread_abs",
        "spread_pct",
        F.col("ts_diff_seconds").cast("decimal(10,2)").alias("ts_diff_seconds"),
    )
