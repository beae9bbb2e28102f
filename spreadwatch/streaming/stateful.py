"""Running aggregates kept in the streaming state store.

Each aggregate runs in update mode: a micro-batch emits only the groups it
changed, as an increment of the sink. Because every aggregate here is a
monotone merge (first by id, newest by time, a growing count, a maximum), the
current state is the same merge over all emitted rows, which ``current_*``
computes. The stream merges earlier increments in the same way as it goes, so
superseded updates drop out and reading stays cheap. State and progress live
in the checkpoint, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.spread import spread_pct
from ..functions.symbols import base_symbol
from ..functions.timecols import epoch_micros, truncate
from ..operators import flatten
from ..operators.latest import side_by_side
from .segments import append_increment, merge_segments, read_segments
from .sinks import start

FIRST_CANDLE_DDL = (
    "product_id string, candle_start timestamp_ntz, first struct<close_price: decimal(28,12), "
    "volume: decimal(28,12), fetched_at: timestamp_ntz, source_row_id: bigint>"
)
LATEST_DDL = (
    "base_symbol string, exchange string, newest struct<symbol: string, close_price: decimal(28,12), "
    "event_ts: timestamp_ntz>, order_key struct<neg_micros: bigint, symbol: string, close_price: decimal(28,12)>"
)
HOURLY_DDL = "hour_bucket timestamp_ntz, source string, records_ingested bigint"
MINUTES_DDL = "base_symbol string, minute timestamp_ntz, rows bigint, max_spread_pct decimal(10,6)"


def run_updates(
    aggregate: DataFrame, merge: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into ``sink``; ``merge`` is the ``merge_*`` function of the aggregate."""

    def run(updates: DataFrame, batch_id: int) -> None:
        append_increment(updates, sink, batch_id)
        merge_segments(aggregate.sparkSession, sink, aggregate.schema, batch_id + 1, merge)

    return start(aggregate.writeStream.outputMode("update").foreachBatch(run), checkpoint, trigger)


def stream_table(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def first_candles(changes: DataFrame) -> DataFrame:
    """Per one-minute candle, the valid observation with the lowest raw id."""
    rows = flatten.price_rows(flatten.map_feed(changes, flatten.CANDLES))
    first = F.min_by(F.struct("close_price", "volume", "fetched_at", "source_row_id"), "source_row_id")
    return rows.groupBy(F.col("symbol").alias("product_id"), F.col("event_ts").alias("candle_start")).agg(
        first.alias("first")
    )


def merge_first_candles(updates: DataFrame) -> DataFrame:
    return updates.groupBy("product_id", "candle_start").agg(F.min_by("first", "first.source_row_id").alias("first"))


def current_first_candles(spark: SparkSession, sink: str) -> DataFrame:
    return merge_first_candles(read_segments(spark, sink, FIRST_CANDLE_DDL)).select("product_id", "candle_start", "first.*")


def latest_prices(prices: DataFrame) -> DataFrame:
    """Newest price per (exchange, base_symbol); ties to the lowest symbol,
    then the lowest close. Arrival order does not matter."""
    keyed = prices.select(
        base_symbol(F.col("exchange"), F.col("symbol")).alias("base_symbol"), "exchange", "symbol", "close_price", "event_ts"
    ).filter(F.col("base_symbol").isNotNull())
    order = F.struct(
        (-epoch_micros(F.col("event_ts"))).alias("neg_micros"), F.col("symbol"), F.col("close_price")
    )
    keyed = keyed.withColumn("order_key", order)
    return keyed.groupBy("base_symbol", "exchange").agg(
        F.min_by(F.struct("symbol", "close_price", "event_ts"), "order_key").alias("newest"),
        F.min("order_key").alias("order_key"),
    )


def merge_latest_prices(updates: DataFrame) -> DataFrame:
    return updates.groupBy("base_symbol", "exchange").agg(
        F.min_by("newest", "order_key").alias("newest"), F.min("order_key").alias("order_key")
    )


def current_latest_prices(spark: SparkSession, sink: str) -> DataFrame:
    merged = merge_latest_prices(read_segments(spark, sink, LATEST_DDL))
    return merged.select("base_symbol", "exchange", "newest.close_price", "newest.event_ts")


def current_live_spread(spark: SparkSession, sink: str) -> DataFrame:
    """The live spread over the current newest prices."""
    wide = side_by_side(current_latest_prices(spark, sink), "close_price", "binance_price", "coinbase_price")
    return wide.select(
        "base_symbol",
        "binance_price",
        "coinbase_price",
        spread_pct(F.col("binance_price"), F.col("coinbase_price")).alias("spread_pct"),
    )


def hourly_ingest_counts(changes: DataFrame) -> DataFrame:
    """Running count of raw rows per load hour and source."""
    loaded = changes.filter(F.col("ingested_at").isNotNull())
    return loaded.groupBy(truncate(F.col("ingested_at"), "hour").alias("hour_bucket"), "source").agg(
        F.count(F.lit(1)).alias("records_ingested")
    )


def merge_hourly_ingest_counts(updates: DataFrame) -> DataFrame:
    return updates.groupBy("hour_bucket", "source").agg(F.max("records_ingested").alias("records_ingested"))


def current_hourly_ingest_counts(spark: SparkSession, sink: str) -> DataFrame:
    return merge_hourly_ingest_counts(read_segments(spark, sink, HOURLY_DDL))


def opportunity_minutes(opps: DataFrame) -> DataFrame:
    """Running count and widest spread of opportunities per base asset and
    detection minute."""
    detected = opps.filter(F.col("detected_at").isNotNull())
    return detected.groupBy("base_symbol", truncate(F.col("detected_at"), "minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("spread_pct").alias("max_spread_pct")
    )


def merge_opportunity_minutes(updates: DataFrame) -> DataFrame:
    return updates.groupBy("base_symbol", "minute").agg(
        F.max("rows").alias("rows"), F.max("max_spread_pct").alias("max_spread_pct")
    )


def current_opportunity_minutes(spark: SparkSession, sink: str) -> DataFrame:
    return merge_opportunity_minutes(read_segments(spark, sink, MINUTES_DDL))
