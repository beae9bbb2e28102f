"""Repairing, compacting and rebuilding the stored tables.

Each job writes new files beside the stored table and leaves that unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.symbols import CANDLE_EXCHANGE
from ..functions.timecols import MICROS_PER_SECOND, day_of, micros_between
from ..operators import detection, flatten
from ..schemas import RAW_DDL, schema
from ..session import cut_lineage, pin_utc, work_dir
from ..sources.tables import DAY_COLUMN, append_by_day, latest, read_by_day, read_table
from .core import new_price_rows

CANDLE_SECONDS = 60
#: Values that a finished candle replaces in a price row.
SETTLED_VALUES = [*flatten.PRICE_VALUES, "fetched_at", "source_row_id"]
#: Raw rows in one file of the compacted table.
FILE_ROWS = 1_000_000
SOURCE_KEY, DAY_KEY = "source_key", "fetch_day"


def _forming(fetched_at: str = "fetched_at", event_ts: str = "event_ts"):
    """Whether a candle was fetched before its minute was over."""
    return micros_between(F.col(fetched_at), F.col(event_ts)) < CANDLE_SECONDS * MICROS_PER_SECOND


def unsettled(prices: DataFrame) -> DataFrame:
    """Price rows taken from a candle that was still forming."""
    return prices.filter((F.col("exchange") == CANDLE_EXCHANGE) & _forming())


def finished_candles(raw: DataFrame) -> DataFrame:
    """Per candle the last observation made after its minute was over."""
    rows = flatten.flatten_candles(raw).filter(~_forming())
    last = F.max_by(F.struct(*SETTLED_VALUES), F.struct("fetched_at", "source_row_id"))
    return rows.groupBy("symbol", "event_ts").agg(last.alias("finished"))


def write_settled_days(prices: DataFrame, found: DataFrame, path: str) -> None:
    """Write the days of ``prices`` that ``found`` candles repair to ``path``, whole and repaired.
    All other days stay where they are; ``read_settled`` puts both together."""
    days = found.select(day_of(F.col("event_ts")).alias(DAY_COLUMN)).distinct()
    affected = prices.withColumn(DAY_COLUMN, day_of(F.col("event_ts"))).join(days, DAY_COLUMN, "left_semi")
    repair = (F.col("exchange") == CANDLE_EXCHANGE) & _forming() & F.col("finished").isNotNull()
    values = {c: F.when(repair, F.col(f"finished.{c}")).otherwise(F.col(c)) for c in SETTLED_VALUES}
    repaired = affected.join(found, ["symbol", "event_ts"], "left").select(*[values.get(c, F.col(c)).alias(c) for c in prices.columns])
    append_by_day(repaired, path, "prices")


def read_settled(prices: DataFrame, path: str) -> DataFrame:
    """``prices`` with the days repaired in ``path`` in place of its own."""
    repaired = read_by_day(prices.sparkSession, path, "prices")
    days = repaired.select(day_of(F.col("event_ts")).alias(DAY_COLUMN)).distinct()
    kept = prices.withColumn(DAY_COLUMN, day_of(F.col("event_ts"))).join(days, DAY_COLUMN, "left_anti")
    return kept.select(*repaired.columns).union(repaired)


def settle_candles(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Price rows frozen from a forming candle, with the finished candle that raw holds.

    The repaired days of the price table go to ``path``, by default a new folder. A row that was
    repaired counts as finished, so repairing the result again changes nothing.
    """
    prices = read_table(pin_utc(spark), tables_dir, "prices")
    early = unsettled(prices)
    finished = finished_candles(read_table(spark, tables_dir, "market_ticks_raw"))
    found = cut_lineage(finished.join(early.select("symbol", "event_ts"), ["symbol", "event_ts"], "left_semi"))
    write_settled_days(prices, found, path or f"{work_dir(spark, 'settled-prices')}/prices")
    return early.select("symbol", "event_ts", F.col("close_price").alias("stored_close")).join(found, ["symbol", "event_ts"], "left").select(
        "symbol",
        "event_ts",
        "stored_close",
        F.col("finished.source_row_id").alias("raw_id"),
        *[F.col(f"finished.{c}").alias(c) for c in flatten.PRICE_VALUES],
    )


def _source_key(source):
    """A folder name for a source: readable, and never empty or trimmed."""
    return F.concat(F.lit("s-"), F.url_encode(source))


def write_compacted(raw: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``raw`` to ``path`` without repeated loads, in files of about ``file_rows`` rows by source and day.

    Rows of equal file name, source, fetch time and payload are one load; the lowest id stays. Rows
    without a file name all stay. Copies share source and day, so one shuffle, which deals large
    days into several files, both brings them together and lays out the table.
    """
    keyed = raw.withColumns({SOURCE_KEY: _source_key(F.col("source")), DAY_KEY: day_of(F.col("fetched_at"))})
    sizes = keyed.groupBy(SOURCE_KEY, DAY_KEY).agg(F.ceil(F.count("*") / file_rows).cast("int").alias("_files"))
    copy = {
        "_payload": F.sha2("payload", 256),
        "_alone": F.when(F.col("file_name").isNull(), F.col("id")),
    }
    dealt = keyed.join(sizes, [SOURCE_KEY, DAY_KEY]).withColumns(copy)
    dealt = dealt.withColumn("_file", F.pmod(F.xxhash64("file_name", "fetched_at", "_payload"), F.col("_files")))
    dealt = dealt.repartition(SOURCE_KEY, DAY_KEY, "_file")
    same = Window.partitionBy(SOURCE_KEY, DAY_KEY, "_file", "file_name", "source", "fetched_at", "_payload", "_alone")
    kept = dealt.withColumn("_copy", F.row_number().over(same.orderBy("id"))).filter("_copy = 1")
    kept.select(*schema("market_ticks_raw").names, SOURCE_KEY, DAY_KEY).write.partitionBy(SOURCE_KEY, DAY_KEY).parquet(path)


def read_compacted(spark: SparkSession, path: str, source: str | None = None, since: dt.date | None = None) -> DataFrame:
    """The compacted raw table with ``day``; ``source`` and ``since`` (a fetch day) skip whole folders."""
    rows = spark.read.schema(f"{RAW_DDL}, {SOURCE_KEY} string, {DAY_KEY} date").parquet(path)
    if source is not None:
        rows = rows.filter(F.col(SOURCE_KEY) == _source_key(F.lit(source)))
    if since is not None:
        rows = rows.filter(F.col(DAY_KEY) >= F.lit(since))
    return rows.select(*schema("market_ticks_raw").names, F.col(DAY_KEY).alias("day"))


def compact_raw(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The raw history without repeated loads, read back from a new table by source and day."""
    path = path or f"{work_dir(spark, 'compacted')}/market_ticks_raw"
    write_compacted(read_table(pin_utc(spark), tables_dir, "market_ticks_raw"), path)
    return read_compacted(spark, path)


def compare_opportunities(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Both spreads of every key found on either side, and whether they are the 'same', 'changed', 'missing'
    (from ``stored``) or 'extra' (there only). Of stored rows that share a key the widest counts."""
    key = detection.OPPORTUNITY_KEY
    sides = [side.select(*key, F.lit(k).alias("_side"), "spread_pct") for k, side in enumerate((rebuilt, stored))]
    value = lambda k: F.max(F.when(F.col("_side") == k, F.col("spread_pct")))
    both = sides[0].union(sides[1]).groupBy(*key).agg(value(0).alias("rebuilt_spread_pct"), value(1).alias("stored_spread_pct"))
    new, old = F.col("rebuilt_spread_pct"), F.col("stored_spread_pct")
    status = F.when(old.isNull(), "missing").when(new.isNull(), "extra").when(new == old, "same").otherwise("changed")
    return both.withColumn("status", status)


def rebuild_from_raw(
    spark: SparkSession, tables_dir: str, path: str | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Rebuild prices and opportunities from the raw history and compare them with the stored opportunities.

    The new tables go to ``path``/prices and ``path``/opportunities, by default in a new folder.
    ``as_of``, the time written to both, defaults to the latest load.
    """
    raw = read_table(pin_utc(spark), tables_dir, "market_ticks_raw")
    as_of = as_of or latest(raw, "ingested_at") or dt.datetime(1970, 1, 1)
    path = path or work_dir(spark, "rebuilt")
    empty = {t: spark.createDataFrame([], schema(t)) for t in ("prices", "opportunities")}
    append_by_day(new_price_rows(raw, empty["prices"], as_of), f"{path}/prices", "prices")
    prices = read_by_day(spark, f"{path}/prices", "prices")
    found = detection.detect_arbitrage(prices, empty["opportunities"], as_of, lookback=None)
    append_by_day(detection.with_opportunity_id(found), f"{path}/opportunities", "opportunities")
    rebuilt = read_by_day(spark, f"{path}/opportunities", "opportunities")
    return compare_opportunities(rebuilt, read_table(spark, tables_dir, "opportunities"))
