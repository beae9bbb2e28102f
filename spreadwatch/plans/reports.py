"""Monitoring reports over the three layers: what the dashboard shows.

Every report is a lazy DataFrame. Time windows are relative to ``as_of``;
when it is not given, the latest time in the relevant column is used (one
scalar aggregate), and the window bound becomes a literal that reaches the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.spread import spread_pct
from ..functions.symbols import base_symbol
from ..functions.timecols import epoch_seconds, ntz, truncate
from ..operators.detection import OPPORTUNITY_KEY, trailing
from ..operators.latest import latest_per_asset, side_by_side
from ..session import pin_utc
from ..sources.tables import latest, read_table

DEFAULT_RUN_NAMES = ("TASK_FLATTEN_TICKS", "TASK_DETECT_SPREADS")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, name)


def _as_of(df: DataFrame, column: str, as_of: dt.datetime | None) -> dt.datetime:
    if as_of is None:
        as_of = latest(df, column)
    return as_of if as_of is not None else dt.datetime(1970, 1, 1)


def combine_single_rows(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Put single-row aggregates side by side as one row, by stacking them
    (each filling only its own columns) and folding with one aggregate."""
    stacked = None
    for part in parts:
        filled = part.select(
            *[F.col(c) if c in part.columns else F.lit(None).alias(c) for c in columns]
        )
        stacked = filled if stacked is None else stacked.unionByName(filled, allowMissingColumns=False)
    typed = {c: dict(stacked.dtypes)[c] for c in columns}
    return stacked.agg(*[F.max(c).cast(typed[c]).alias(c) for c in columns])


def _ranked_top(df: DataFrame, order: list, k: int, columns: list[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with rank 1..k. The limit runs first (a
    distributed top-k), so the numbering window only sees ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", *columns)


def health_kpis(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One row: rows per layer, widest spread ever, detections in the last 24 h."""
    raw = _read(spark, tables_dir, "market_ticks_raw")
    prices = read_table(spark, tables_dir, "prices")
    opps = read_table(spark, tables_dir, "opportunities")
    as_of = _as_of(opps, "detected_at", as_of)
    since = ntz(as_of - dt.timedelta(hours=24))
    raw_n = raw.agg(F.count(F.lit(1)).alias("raw_total"))
    price_n = prices.agg(F.count(F.lit(1)).alias("staging_total"))
    opp_n = opps.agg(
        F.count(F.lit(1)).alias("arb_total"),
        F.max("spread_pct").alias("max_spread"),
        F.count_if(F.col("detected_at") >= since).alias("arb_24h"),
    )
    return combine_single_rows([raw_n, price_n, opp_n], ["raw_total", "staging_total", "arb_total", "max_spread", "arb_24h"])


def hourly_ingest_counts(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, hours: int = 24
) -> DataFrame:
    """Rows loaded per load hour and source over the trailing window."""
    raw = _read(spark, tables_dir, "market_ticks_raw")
    as_of = _as_of(raw, "ingested_at", as_of)
    recent = trailing(raw.filter(F.col("ingested_at").isNotNull()), "ingested_at", as_of, dt.timedelta(hours=hours))
    counts = recent.groupBy(truncate(F.col("ingested_at"), "hour").alias("hour_bucket"), "source").agg(
        F.count(F.lit(1)).alias("records_ingested")
    )
    return counts.orderBy("hour_bucket", "source")


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored price per exchange and base asset."""
    newest = latest_per_asset(_read(spark, tables_dir, "prices"))
    return newest.select("base_symbol", "exchange", "close_price", "event_ts").orderBy("base_symbol", "exchange")


def live_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ticker and candle price per base asset and their gap, with no
    time tolerance: a stale price is compared as it is."""
    newest = latest_per_asset(_read(spark, tables_dir, "prices"))
    wide = side_by_side(newest, "close_price", "binance_price", "coinbase_price")
    return wide.select(
        "base_symbol",
        "binance_price",
        "coinbase_price",
        spread_pct(F.col("binance_price"), F.col("coinbase_price")).alias("spread_pct"),
    )


def live_spread_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart in time the two latest prices of each asset are."""
    newest = latest_per_asset(_read(spark, tables_dir, "prices"))
    wide = side_by_side(newest, "event_ts", "latest_ts_a", "latest_ts_b")
    both = wide.filter(F.col("latest_ts_a").isNotNull() & F.col("latest_ts_b").isNotNull())
    gap = F.abs(epoch_seconds(F.col("latest_ts_a")) - epoch_seconds(F.col("latest_ts_b")))
    return both.select(
        "base_symbol",
        "latest_ts_a",
        "latest_ts_b",
        gap.cast("bigint").alias("gap_seconds"),
        (gap > F.lit(60)).alias("stale"),
    )


def available_symbols(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, hours: int = 6) -> DataFrame:
    """Sorted distinct base assets priced in the trailing window."""
    prices = _read(spark, tables_dir, "prices")
    as_of = _as_of(prices, "event_ts", as_of)
    recent = trailing(prices, "event_ts", as_of, dt.timedelta(hours=hours))
    bases = recent.select(base_symbol(F.col("exchange"), F.col("symbol")).alias("base_symbol")).filter(
        F.col("base_symbol").isNotNull()
    )
    return bases.distinct().orderBy("base_symbol")


def recent_prices(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, minutes: int = 30) -> DataFrame:
    """Every price of the trailing window with the exchange's own symbol, newest first."""
    prices = _read(spark, tables_dir, "prices")
    as_of = _as_of(prices, "event_ts", as_of)
    recent = trailing(prices, "event_ts", as_of, dt.timedelta(minutes=minutes))
    return recent.select("exchange", "symbol", "close_price", "event_ts").orderBy(F.desc("event_ts"))


def top_spreads(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` widest stored spreads."""
    opps = _read(spark, tables_dir, "opportunities")
    order = [F.desc("spread_pct"), *[F.asc(c) for c in OPPORTUNITY_KEY], F.asc("id")]
    cols = ["base_symbol", "price_a", "price_b", "spread_pct", "ts_diff_seconds", "detected_at"]
    return _ranked_top(opps, order, k, cols)


def recent_opportunities(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most recently detected opportunities."""
    opps = _read(spark, tables_dir, "opportunities")
    order = [F.desc_nulls_last("detected_at"), *[F.asc(c) for c in OPPORTUNITY_KEY], F.asc("id")]
    cols = [
        "base_symbol",
        "exchange_a",
        "price_a",
        "exchange_b",
        "price_b",
        "spread_pct",
        "ts_diff_seconds",
        "detected_at",
    ]
    return _ranked_top(opps, order, k, cols)


def spread_trend(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, hours: int = 24) -> DataFrame:
    """Spread per detection over the trailing window, oldest first."""
    opps = _read(spark, tables_dir, "opportunities")
    as_of = _as_of(opps, "detected_at", as_of)
    recent = trailing(opps, "detected_at", as_of, dt.timedelta(hours=hours))
    return recent.select(F.col("base_symbol").alias("symbol"), "detected_at", "spread_pct").orderBy("detected_at")


def price_history(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | None = None,
    hours: int = 6,
    symbol: str | None = None,
) -> DataFrame:
    """Close prices of the trailing window per base asset, oldest first."""
    prices = _read(spark, tables_dir, "prices")
    as_of = _as_of(prices, "event_ts", as_of)
    recent = trailing(prices, "event_ts", as_of, dt.timedelta(hours=hours))
    rows = recent.select(
        base_symbol(F.col("exchange"), F.col("symbol")).alias("symbol"), "exchange", "event_ts", "close_price"
    )
    if symbol is not None:
        rows = rows.filter(F.col("symbol") == F.lit(symbol))
    return rows.orderBy("event_ts")


def run_history(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | None = None,
    hours: int = 1,
    names: tuple[str, ...] = DEFAULT_RUN_NAMES,
) -> DataFrame:
    """Recent runs of the named tasks, newest first."""
    runs = _read(spark, tables_dir, "task_runs")
    as_of = _as_of(runs, "scheduled_time", as_of)
    recent = trailing(runs, "scheduled_time", as_of, dt.timedelta(hours=hours)).filter(F.col("name").isin(*names))
    return recent.select("name", "state", "scheduled_time", "return_value").orderBy(F.desc("scheduled_time"))


def layer_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and newest time of each layer, always three rows."""
    raw = _read(spark, tables_dir, "market_ticks_raw")
    prices = read_table(spark, tables_dir, "prices")
    opps = read_table(spark, tables_dir, "opportunities")

    def layer(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.max(column).alias("latest")).select(
            F.lit(name).alias("layer"), "row_count", "latest"
        )

    return (
        layer(raw, "raw", "ingested_at")
        .unionByName(layer(prices, "staging", "event_ts"))
        .unionByName(layer(opps, "analytics", "detected_at"))
    )


def symbol_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base asset of every stored (exchange, symbol), with its row count."""
    prices = _read(spark, tables_dir, "prices")
    counts = prices.groupBy("exchange", "symbol").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "exchange", "symbol", base_symbol(F.col("exchange"), F.col("symbol")).alias("base_symbol"), "rows"
    )


def unpaired_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base assets stored for one exchange only."""
    prices = _read(spark, tables_dir, "prices")
    keyed = prices.select(
        base_symbol(F.col("exchange"), F.col("symbol")).alias("base_symbol"), "exchange", "symbol", "event_ts"
    ).filter(F.col("base_symbol").isNotNull())
    per_symbol = keyed.groupBy("base_symbol", "exchange", "symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.max("event_ts").alias("last_event_ts")
    )
    per_exchange = per_symbol.groupBy("base_symbol", "exchange").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("rows").alias("rows"), F.max("last_event_ts").alias("last_event_ts")
    )
    per_base = per_exchange.groupBy("base_symbol").agg(
        F.count(F.lit(1)).alias("_exchanges"), F.max(F.struct("exchange", "symbols", "rows", "last_event_ts")).alias("_e")
    )
    return per_base.filter(F.col("_exchanges") == 1).select(
        "base_symbol", "_e.exchange", "_e.symbols", F.col("_e.rows").cast("bigint").alias("rows"), "_e.last_event_ts"
    )
