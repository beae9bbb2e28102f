"""Analyses of matched pairs and stored opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.spread import pct_literal, reaches, relative_change_pct, spread_double, spread_pct
from ..functions.timecols import day_of, micros_between, truncate
from ..operators.matching import match_quotes
from ..operators.sequences import previous_values, runs
from ..session import cut_lineage, pin_utc
from ..sources.tables import read_table

# Thresholds in percent compared by the sensitivity table, with their column names.
SENSITIVITY_THRESHOLDS = {
    "at_002": "0.02",
    "at_005": "0.05",
    "at_010": "0.1",
    "at_020": "0.2",
    "at_050": "0.5",
    "at_100": "1.0",
}
PERCENTILE_ACCURACY = 10000
EPISODE_GAP_S = 300
JUMP_PCT = 1.0


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, name)


def _positive_pairs(spark: SparkSession, tables_dir: str, tolerance_s: int) -> DataFrame:
    pairs = match_quotes(_read(spark, tables_dir, "prices"), tolerance_s)
    return pairs.filter(F.least("price_a", "price_b") > F.lit(0))


def threshold_sensitivity(spark: SparkSession, tables_dir: str, tolerance_s: int = 60) -> DataFrame:
    """Matched pairs per base asset reaching each of several thresholds."""
    pairs = _positive_pairs(spark, tables_dir, tolerance_s)
    a, b = F.col("price_a"), F.col("price_b")
    return pairs.groupBy("base_symbol").agg(
        F.count(F.lit(1)).alias("pairs"), *[F.count_if(reaches(a, b, t)).alias(n) for n, t in SENSITIVITY_THRESHOLDS.items()]
    )


def spread_percentiles_approx(spark: SparkSession, tables_dir: str, tolerance_s: int = 60) -> DataFrame:
    """Approximate median, 90th and 99th percentile spread per base asset."""
    pairs = _positive_pairs(spark, tables_dir, tolerance_s)
    s = spread_double(F.col("price_a"), F.col("price_b"))
    q = F.percentile_approx(s, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    per_base = pairs.groupBy("base_symbol").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
    return per_base.select(
        "base_symbol", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def hourly_opportunity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored opportunities and their widest spread per base asset and detection hour."""
    opps = _read(spark, tables_dir, "opportunities").filter(F.col("detected_at").isNotNull())
    per_key = opps.groupBy(
        "base_symbol", truncate(F.col("detected_at"), "hour").alias("hour"), "exchange_a", "exchange_b", "event_ts_a", "event_ts_b"
    ).agg(F.count(F.lit(1)).alias("_n"), F.max("spread_pct").alias("_max"))
    return per_key.groupBy("base_symbol", "hour").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.max("_max").alias("max_spread_pct"),
    )


def opportunity_symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base asset: how many opportunities, how wide, first and last seen."""
    opps = _read(spark, tables_dir, "opportunities")
    per_key = opps.groupBy("base_symbol", "exchange_a", "exchange_b", "event_ts_a", "event_ts_b").agg(
        F.count(F.lit(1)).alias("_n"), F.max("spread_pct").alias("_max"), F.max("detected_at").alias("_det")
    )
    return per_key.groupBy("base_symbol").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.max("_max").alias("max_spread_pct"),
        F.min("event_ts_a").alias("first_event_ts"),
        F.max("_det").alias("last_detected_at"),
    )


def opportunity_episodes(spark: SparkSession, tables_dir: str, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Runs of an asset's opportunities with no more than ``gap_s`` between
    consecutive observation times."""
    opps = _read(spark, tables_dir, "opportunities")
    times = cut_lineage(
        opps.groupBy("base_symbol", "event_ts_a").agg(F.count(F.lit(1)).alias("_n"), F.max("spread_pct").alias("_max"))
    )
    with_prev = previous_values(times, ["base_symbol"], "event_ts_a", [], ["event_ts_a"])
    gap_us = micros_between(F.col("event_ts_a"), F.col("prev_event_ts_a"))
    starts = F.col("prev_event_ts_a").isNull() | (gap_us > F.lit(gap_s * 1_000_000))
    labelled = runs(with_prev, ["base_symbol"], "event_ts_a", starts)
    return labelled.groupBy("base_symbol", F.col("run_start").alias("episode_start")).agg(
        F.max("event_ts_a").alias("episode_end"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.max("_max").alias("max_spread_pct"),
    )


def daily_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, exchange and symbol: count, lowest, highest and last close."""
    prices = _read(spark, tables_dir, "prices")
    last = F.max_by("close_price", F.struct(F.col("event_ts"), -F.col("close_price")))
    return prices.groupBy(day_of(F.col("event_ts")).alias("day"), "exchange", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("close_price").alias("low_close"),
        F.max("close_price").alias("high_close"),
        last.alias("last_close"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def price_jumps(spark: SparkSession, tables_dir: str, pct: float = JUMP_PCT) -> DataFrame:
    """Prices that moved at least ``pct`` percent from the previous observation
    of the same symbol."""
    prices = _read(spark, tables_dir, "prices").select("exchange", "symbol", "event_ts", "close_price")
    with_prev = previous_values(prices, ["exchange", "symbol"], "event_ts", ["close_price"], ["close_price"])
    prev, close = F.col("prev_close_price"), F.col("close_price")
    jumps = with_prev.filter((prev > F.lit(0)) & (F.abs(close - prev) * F.lit(100) >= pct_literal(pct) * prev))
    return jumps.select(
        "exchange",
        "symbol",
        "event_ts",
        prev.alias("prev_close"),
        "close_price",
        relative_change_pct(close, prev).alias("jump_pct"),
    )


def quote_mismatch_spreads(spark: SparkSession, tables_dir: str, tolerance_s: int = 60, pct: float = 0.05) -> DataFrame:
    """Matched pairs per base asset and candle quote currency (the text after
    the first '-' of the product, NULL when there is none): how many pairs,
    how many reach the threshold, and the widest spread. Since the base
    symbol ignores the quote, a EUR-quoted candle paired with a USDT ticker
    shows up here as a wide, spurious gap."""
    pairs = _positive_pairs(spark, tables_dir, tolerance_s)
    quote = F.when(F.col("symbol_b").contains("-"), F.expr("substr(symbol_b, instr(symbol_b, '-') + 1)"))
    a, b = F.col("price_a"), F.col("price_b")
    return pairs.groupBy("base_symbol", quote.alias("candle_quote")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(reaches(a, b, pct)).alias("at_threshold"),
        F.max(spread_pct(a, b)).alias("max_spread_pct"),
    )
