"""Alerts on price gaps between the two exchanges, kept while prices stream in.

A moment is the time of a ticker that has candles to compare with; its gap is the smallest among
them. Successive moments whose gap reaches the threshold form one alert, which the next
moment of agreement closes.

Late prices may extend, split, join or end alerts of any age. Each micro-batch therefore works
out anew the hours of an asset that its rows touch, from all prices there are, and appends their
stretches of open and agreeing moments with the batch number. The newest version of an
hour counts; older ones drop out as the increments are merged. Reading the alerts joins stretches
across hours, so it costs by the stretches and not by prices or batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.spread import reaches, spread_abs
from ..functions.symbols import CANDLE_EXCHANGE, TICKER_EXCHANGE
from ..functions.timecols import epoch_seconds, from_epoch_seconds
from ..operators.matching import DEFAULT_PCT, DEFAULT_TOLERANCE_S, match_sides, with_base_symbol
from ..operators.sequences import previous_values, runs
from ..schemas import PRICES_DDL
from .segments import FANOUT, append_increment, merge_segments, read_segments
from .sinks import start

HOUR_S = 3600
STRETCHES_DDL = (
    "base_symbol string, hour bigint, start timestamp_ntz, open boolean, moments bigint, max_gap decimal(38,6), version bigint"
)


def touched_hours(prices: DataFrame, tolerance_s: int = DEFAULT_TOLERANCE_S) -> DataFrame:
    """The assets and hours (since 1970) whose moments depend on these prices."""
    reach = F.when(F.col("exchange") == CANDLE_EXCHANGE, tolerance_s).otherwise(0)
    second = epoch_seconds(F.col("event_ts"))
    hours = F.sequence(F.floor((second - reach) / HOUR_S), F.floor((second + reach) / HOUR_S))
    known = with_base_symbol(prices).filter(F.col("base_symbol").isNotNull())
    return known.select("base_symbol", F.explode(hours).alias("hour")).distinct()


def stretches(prices: DataFrame, hours: DataFrame, pct: float = DEFAULT_PCT, tolerance_s: int = DEFAULT_TOLERANCE_S) -> DataFrame:
    """Successive moments of the same state within each of the given ``hours``."""
    hour = F.floor(epoch_seconds(F.col("event_ts")) / HOUR_S)
    tickers = with_base_symbol(prices.filter(F.col("exchange") == TICKER_EXCHANGE)).withColumn("hour", hour)
    pairs = match_sides(tickers.join(hours, ["base_symbol", "hour"], "left_semi"), prices, tolerance_s)
    a, b = F.col("price_a"), F.col("price_b")
    moments = (
        pairs.filter(F.least(a, b) > 0)
        .groupBy("base_symbol", F.col("event_ts_a").alias("at"))
        .agg(F.bool_and(reaches(a, b, pct)).alias("open"), F.min(F.try_divide(spread_abs(a, b) * 100, F.least(a, b))).alias("gap"))
        .withColumn("hour", F.floor(epoch_seconds(F.col("at")) / HOUR_S))
    )
    in_order = Window.partitionBy("base_symbol", "hour").orderBy("at")
    changed = ~F.col("open").eqNullSafe(F.lag("open").over(in_order))
    return (
        moments.withColumn("changed_at", F.when(changed, F.col("at")))
        .withColumn("start", F.max("changed_at").over(in_order))
        .groupBy("base_symbol", "hour", "start")
        .agg(F.first("open").alias("open"), F.count("*").alias("moments"), F.max("gap").cast("decimal(38,6)").alias("max_gap"))
    )


def newest_versions(found: DataFrame) -> DataFrame:
    """The stretches of each asset and hour as last worked out."""
    newest = F.max("version").over(Window.partitionBy("base_symbol", "hour"))
    return found.withColumn("_newest", newest).filter("version = _newest").drop("_newest")


def gap_alerts(
    spark: SparkSession,
    prices_path: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    pct: float = DEFAULT_PCT,
    tolerance_s: int = DEFAULT_TOLERANCE_S,
    fanout: int = FANOUT,
) -> StreamingQuery:
    """Keep the alerts for the price files in ``prices_path`` as they arrive; ``current_alerts`` reads them.

    Rows may come in any order, repeatedly and late. A batch that is run again changes nothing.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        hours = touched_hours(batch, tolerance_s).persist()
        try:
            first, last = hours.agg(F.min("hour"), F.max("hour")).first()
            bound = lambda hour, seconds: from_epoch_seconds(F.lit(hour).cast("bigint") * HOUR_S + seconds)
            near = F.col("event_ts").between(bound(first, -tolerance_s - 1), bound(last, HOUR_S + tolerance_s + 1))
            prices = spark.read.schema(PRICES_DDL).parquet(prices_path).filter(near)
            found = stretches(prices, hours, pct, tolerance_s).withColumn("version", F.lit(batch_id).cast("bigint"))
            append_increment(found, sink, batch_id)
        finally:
            hours.unpersist()
        merge_segments(spark, sink, STRETCHES_DDL, batch_id + 1, newest_versions, fanout)

    return start(spark.readStream.schema(PRICES_DDL).parquet(prices_path).writeStream.foreachBatch(run), checkpoint, trigger)


def current_alerts(spark: SparkSession, sink: str, fanout: int = FANOUT) -> DataFrame:
    """One row per alert: when it opened and closed (NULL while open), its moments and its greatest
    gap in percent (NULL from 10000 on)."""
    found = newest_versions(read_segments(spark, sink, STRETCHES_DDL, fanout))
    states = previous_values(found, ["base_symbol"], "start", [], ["open"])
    was_open = F.coalesce("prev_open", F.lit(False))
    # Each stretch after an opening, up to the first agreeing one, belongs to that alert.
    alerts = runs(states, ["base_symbol"], "start", F.col("open") & ~was_open).filter(F.col("open") | was_open)
    return alerts.groupBy("base_symbol", F.col("run_start").alias("opened_at")).agg(
        F.min(F.when(~F.col("open"), F.col("start"))).alias("closed_at"),
        F.sum(F.when(F.col("open"), F.col("moments"))).alias("moments"),
        F.max(F.when(F.col("open"), F.col("max_gap"))).try_cast("decimal(10,6)").alias("max_gap_pct"),
    )
