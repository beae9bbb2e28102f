"""Small made-up tables for edge-case tests; no row is real market data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spreadwatch.schemas import OPPORTUNITIES_DDL, PRICES_DDL, RAW_DDL


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def prices(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (symbol, exchange, event_ts text, close) with the rest filled in."""
    full = []
    for i, (symbol, exchange, event_ts, close) in enumerate(rows):
        t = ts(event_ts)
        full.append((symbol, exchange, t, None, None, None, Decimal(str(close)), None, t, i, t))
    return spark.createDataFrame(full, PRICES_DDL)


def empty_opportunities(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], OPPORTUNITIES_DDL)


def raw(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (id, source, fetched_at text, payload text)."""
    full = [(i, s, ts(f), p, "raw/test.jsonl", ts(f)) for i, s, f, p in rows]
    return spark.createDataFrame(full, RAW_DDL)
