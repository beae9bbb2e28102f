"""Raw envelopes to typed price rows.

Tickers (source ``binance``) carry 24-hour figures and are observed at their
fetch time; candles (source ``coinbase``) carry one-minute figures and are
observed at their epoch start. Both map onto the same price columns. Rows
that cannot become price rows keep the first rule they break.

First write wins: per (symbol, exchange, event_ts) the row with the lowest
(fetched_at, raw id) is kept, and a key already stored is never updated, so
a candle first seen while still forming keeps that close.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import payload as P
from ..functions.timecols import from_epoch_seconds

PRICE_KEY = ["symbol", "exchange", "event_ts"]
PRICE_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]

# Reasons a raw exchange row cannot become a price row, in the order checked.
REJECT_REASONS = ["not_object", "duplicate_member", "bad_symbol", "no_close", "bad_number"]

# Candle times must fall in years 1 to 9999.
_MIN_EPOCH_S = -62135596800
_MAX_EPOCH_S = 253402300799


@dataclass(frozen=True)
class Feed:
    """How one poller's payload maps onto price columns."""

    source: str
    symbol: str
    open: str
    high: str
    low: str
    close: str
    volume: str
    time: str | None  # epoch-seconds member; None means the fetch time is the event time

    @property
    def number_members(self) -> list[str]:
        return [self.open, self.high, self.low, self.close, self.volume]


TICKERS = Feed("binance", "symbol", "openPrice", "highPrice", "lowPrice", "lastPrice", "volume", None)
CANDLES = Feed("coinbase", "product_id", "open", "high", "low", "close", "volume", "time")
FEEDS = (TICKERS, CANDLES)


def _reason(feed: Feed) -> Column:
    symbol = P.string_value(feed.symbol)
    bad_symbol = symbol.isNull() | (F.length(symbol) > F.lit(P.MAX_SYMBOL_LENGTH))
    bad_number = F.lit(False)
    for name in feed.number_members:
        bad_number = bad_number | P.bad_number(name)
    if feed.time is not None:
        t = P.integer_value(feed.time)
        bad_number = bad_number | t.isNull() | (t < F.lit(_MIN_EPOCH_S)) | (t > F.lit(_MAX_EPOCH_S))
    return (
        F.when(~F.col("_m_is_object"), F.lit("not_object"))
        .when(F.col("_v").isNull(), F.lit("duplicate_member"))
        .when(bad_symbol, F.lit("bad_symbol"))
        .when(~P.is_present(feed.close), F.lit("no_close"))
        .when(bad_number, F.lit("bad_number"))
    )


def _close_valid(feed: Feed) -> Column:
    symbol = P.string_value(feed.symbol)
    core = (
        F.col("_m_is_object")
        & F.col("_v").isNotNull()
        & symbol.isNotNull()
        & (F.length(symbol) <= F.lit(P.MAX_SYMBOL_LENGTH))
        & P.number_value(feed.close).isNotNull()
    )
    if feed.time is not None:
        core = core & P.integer_value(feed.time).between(_MIN_EPOCH_S, _MAX_EPOCH_S)
    return core


def _event_ts(feed: Feed) -> Column:
    if feed.time is None:
        return F.col("fetched_at")
    t = P.integer_value(feed.time)
    return F.when(t.between(_MIN_EPOCH_S, _MAX_EPOCH_S), from_epoch_seconds(t))


def _by_feed(feeds: tuple[Feed, ...], build) -> Column:
    """One expression choosing, per row, the feed of its source."""
    expr = None
    for feed in feeds:
        cond = F.col("source") == F.lit(feed.source)
        expr = F.when(cond, build(feed)) if expr is None else expr.when(cond, build(feed))
    return expr


def map_feeds(raw: DataFrame, feeds: tuple[Feed, ...] = FEEDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row of the feeds' sources with its price columns and a
    reject reason (NULL when the row maps to a valid price row), in one scan
    of the raw table and one parse of each payload.

    Output: id, source, symbol, exchange, event_ts, open_price, high_price,
    low_price, close_price, volume, fetched_at, reason, close_valid, and the
    raw columns named in ``carry``.
    ``close_valid`` is looser than a NULL reason: the row is an object with
    a usable symbol, close and (for candles) time, whatever its other
    fields hold.
    """
    sources = [f.source for f in feeds]
    rows = raw.filter(F.col("source").isin(*sources)).select("id", "source", "fetched_at", "payload", *carry)
    strings = tuple(dict.fromkeys(f.symbol for f in feeds))
    numbers = tuple(dict.fromkeys(n for f in feeds for n in f.number_members))
    integers = tuple(dict.fromkeys(f.time for f in feeds if f.time))
    rows = P.with_members(P.with_parsed(rows, "payload"), text="payload", strings=strings, numbers=numbers, integers=integers)
    reason = _by_feed(feeds, _reason)
    return rows.select(
        "id",
        "source",
        _by_feed(feeds, lambda f: P.string_value(f.symbol)).alias("symbol"),
        F.col("source").alias("exchange"),
        _by_feed(feeds, _event_ts).alias("event_ts"),
        _by_feed(feeds, lambda f: P.number_value(f.open)).alias("open_price"),
        _by_feed(feeds, lambda f: P.number_value(f.high)).alias("high_price"),
        _by_feed(feeds, lambda f: P.number_value(f.low)).alias("low_price"),
        _by_feed(feeds, lambda f: P.number_value(f.close)).alias("close_price"),
        _by_feed(feeds, lambda f: P.number_value(f.volume)).alias("volume"),
        "fetched_at",
        reason.alias("reason"),
        F.coalesce(_by_feed(feeds, _close_valid), F.lit(False)).alias("close_valid"),
        *carry,
    )


def map_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    """``map_feeds`` for one feed."""
    return map_feeds(raw, (feed,))


def mapped_rows(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Ticker and candle mappings of the raw rows, valid and rejected alike."""
    return map_feeds(raw, FEEDS, carry)


def price_rows(mapped: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid mapped rows as price rows, repeats kept (one per raw id)."""
    return mapped.filter(F.col("reason").isNull()).select(
        F.col("id").alias("source_row_id"),
        "symbol",
        "exchange",
        "event_ts",
        *PRICE_VALUES,
        "fetched_at",
        *carry,
    )


def close_observations(mapped: DataFrame) -> DataFrame:
    """Rows with a usable symbol, event time and close, other fields aside:
    id, symbol, exchange, event_ts, close_price, fetched_at."""
    return mapped.filter(F.col("close_valid")).select("id", "symbol", "exchange", "event_ts", "close_price", "fetched_at")


def rejected_rows(mapped: DataFrame) -> DataFrame:
    return mapped.filter(F.col("reason").isNotNull()).select("id", "source", "reason")


def flatten_tickers(raw: DataFrame) -> DataFrame:
    return price_rows(map_feed(raw, TICKERS))


def flatten_candles(raw: DataFrame) -> DataFrame:
    return price_rows(map_feed(raw, CANDLES))


def unify_prices(raw: DataFrame) -> DataFrame:
    """Valid ticker and candle price rows together; other sources drop out."""
    return price_rows(mapped_rows(raw))


def first_writes(prices: DataFrame) -> DataFrame:
    """One row per price key: the one with the lowest (fetched_at, source_row_id).

    A hash aggregate on the key with a struct minimum, so repeated
    observations of one key combine map-side before the shuffle.
    """
    kept = F.min(F.struct("fetched_at", "source_row_id", *PRICE_VALUES)).alias("_first")
    return prices.groupBy(*PRICE_KEY).agg(kept).select(
        *PRICE_KEY,
        *[F.col(f"_first.{c}").alias(c) for c in PRICE_VALUES],
        F.col("_first.fetched_at").alias("fetched_at"),
        F.col("_first.source_row_id").alias("source_row_id"),
    )


def not_yet_stored(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidate price rows whose key is absent from ``existing`` (insert-only)."""
    return candidates.join(existing.select(*PRICE_KEY), on=PRICE_KEY, how="left_anti")
