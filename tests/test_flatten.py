"""Flattening raw envelopes, checked against a plain-Python reading of the rules."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from spreadwatch.operators import flatten
from spreadwatch.plans.core import new_price_rows
from spreadwatch.schemas import PRICES_DDL
from spreadwatch.session import pin_utc

from .builders import raw
from .conftest import tables

FEEDS = {
    "binance": ("symbol", ["openPrice", "highPrice", "lowPrice", "lastPrice", "volume"], None),
    "coinbase": ("product_id", ["open", "high", "low", "close", "volume"], "time"),
}
Q = Decimal("0.000000000001")


class _Dup(Exception):
    pass


def _pairs(kv):
    keys = [k for k, _ in kv]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(kv)


def _number(v):
    """Finite decimal value of a JSON number or numeric string, else raise."""
    if isinstance(v, bool) or not isinstance(v, (int, Decimal, str)):
        raise ValueError(v)
    d = Decimal(v.strip()) if isinstance(v, str) else Decimal(v)
    if not d.is_finite():
        raise ValueError(v)
    return d


def expected_row(source, fetched_at, payload):
    """(reason, mapped values) by the rules, in plain Python."""
    sym_key, fields, time_key = FEEDS[source]
    try:
        obj = json.loads(payload, object_pairs_hook=_pairs, parse_float=Decimal)
    except _Dup:
        return "duplicate_member", None
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    sym = obj.get(sym_key)
    if not isinstance(sym, str) or len(sym) > 20:
        return "bad_symbol", None
    if obj.get(fields[3]) is None:
        return "no_close", None
    values = []
    try:
        for f in fields:
            v = obj.get(f)
            values.append(None if v is None else _number(v).quantize(Q, ROUND_HALF_UP))
        if time_key is not None:
            t = _number(obj.get(time_key)) if obj.get(time_key) is not None else None
            if t is None or t != t.to_integral_value():
                raise ValueError(t)
            event_ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(t))
        else:
            event_ts = fetched_at
    except (ValueError, InvalidOperation):
        return "bad_number", None
    return None, (sym, source, event_ts, *values)


def _check_against_python(spark, raw_df):
    mapped = flatten.mapped_rows(raw_df).collect()
    by_id = {r.id: r for r in mapped}
    source_rows = [r for r in raw_df.collect() if r.source in FEEDS]
    assert len(by_id) == len(source_rows)
    for r in source_rows:
        reason, values = expected_row(r.source, r.fetched_at, r.payload)
        got = by_id[r.id]
        assert got.reason == reason, (r.payload, got.reason, reason)
        if reason is None:
            assert (got.symbol, got.exchange, got.event_ts, got.open_price, got.high_price, got.low_price,
                    got.close_price, got.volume) == values, r.payload


def test_odd_raw_table_maps_as_the_rules_say(spark):
    raw_df = spark.read.parquet(f"{tables('odd')}/market_ticks_raw.parquet")
    _check_against_python(spark, raw_df)


# Made-up payloads for the test, one per fault the flatten must handle.
FAULTY = [
    (1, "binance", '{"symbol": "BTCUSDT", "lastPrice": "61.408", "volume": "90311.7"}'),
    (2, "binance", '{"symbol": "BTCUSDT", "lastPrice": "NaN"}'),
    (3, "binance", '{"symbol": "BTCUSDT", "lastPrice": ""}'),
    (4, "binance", '{"symbol": "BTCUSDT", "openPrice": "1"}'),
    (5, "binance", '{"symbol": "BTCUSDT", "lastPrice": "0", "lowPrice": null}'),
    (6, "binance", "null"),
    (7, "binance", '{"symbol": "A", "symbol": "B", "lastPrice": "1"}'),
    (8, "binance", '{"symbol": "ABCDEFGHIJKLMNOPQRSTU", "lastPrice": "1"}'),
    (9, "binance", '{"symbol": "BTCUSDT", "lastPrice": "x"}'),
    (10, "binance", '{"symbol": 12, "lastPrice": "1"}'),
    (11, "binance", '{"symbol": "BTCUSDT", "lastPrice": true}'),
    (12, "binance", '[1, 2]'),
    (13, "binance", '{"symbol": "BTCUSDT", "lastPrice": '),
    (20, "coinbase", '{"product_id": "BTC-USD", "time": 1710000000, "low": 18.2, "high": 19.9, "open": 18.5, "close": 19.1, "volume": 77.25}'),
    (21, "coinbase", '{"product_id": "BTC-USD", "time": 1700000060, "low": "9.956e-05", "close": 1e-05}'),
    (22, "coinbase", '{"product_id": "BTC-USD", "time": 1700000060.5, "close": 1}'),
    (23, "coinbase", '{"product_id": "BTC-USD", "close": 1}'),
    (24, "coinbase", '{"product_id": "BTC-USD", "time": "1700000120", "close": "2.5", "low": null}'),
    (25, "coinbase", '{"product_id": "BTC-USD", "time": 1700000000, "close": null}'),
    (26, "kraken", '{"pair": "XBTUSD"}'),
    (27, "BINANCE", '{"symbol": "BTCUSDT", "lastPrice": "1"}'),
]


def test_faulty_payloads(spark):
    raw_df = raw(spark, [(i, s, "2024-01-01 00:00:05.123456", p) for i, s, p in FAULTY])
    _check_against_python(spark, raw_df)
    reasons = {r.id: r.reason for r in flatten.rejected_rows(flatten.mapped_rows(raw_df)).collect()}
    assert reasons == {
        2: "bad_number", 3: "bad_number", 4: "no_close", 6: "not_object", 7: "duplicate_member",
        8: "bad_symbol", 9: "bad_number", 10: "bad_symbol", 11: "bad_number", 12: "not_object",
        13: "not_object", 22: "bad_number", 23: "bad_number", 25: "no_close",
    }
    candle = {r.source_row_id: r for r in flatten.flatten_candles(raw_df).collect()}
    assert candle[20].event_ts == dt.datetime(2024, 3, 9, 16)
    assert candle[20].open_price == Decimal("18.5") and candle[20].close_price == Decimal("19.1")
    assert candle[21].low_price == Decimal("0.000099560000") and candle[21].open_price is None
    assert candle[24].event_ts == dt.datetime(2023, 11, 14, 22, 15, 20)


def test_jobs_give_utc_times_whatever_zone_the_session_had(spark):
    summer = json.dumps({"product_id": "BTC-USD", "time": 1720000000, "close": 1})
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pin_utc(spark)
        raw_df = raw(spark, [(20, "coinbase", "2024-07-03 10:00:05", summer)])
        rows = flatten.flatten_candles(raw_df).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].event_ts == dt.datetime(2024, 7, 3, 9, 46, 40)


def _candle(i, fetched, close):
    return (i, "coinbase", fetched, json.dumps({"product_id": "BTC-USD", "time": 1700000000, "close": close}))


def test_first_write_wins_within_and_across_runs(spark, scratch_dir):
    as_of = dt.datetime(2024, 1, 1)
    first_batch = raw(spark, [_candle(2, "2024-01-01 00:00:10", 2), _candle(1, "2024-01-01 00:00:10", 1)])
    empty = spark.createDataFrame([], PRICES_DDL)
    inserted = new_price_rows(first_batch, empty, as_of).collect()
    assert [(r.close_price, r.source_row_id) for r in inserted] == [(Decimal("1"), 1)]
    new_price_rows(first_batch, empty, as_of).write.parquet(f"{scratch_dir}/prices")
    stored = spark.read.schema(PRICES_DDL).parquet(f"{scratch_dir}/prices")
    later = raw(spark, [_candle(3, "2024-01-01 00:05:10", 3)])
    assert new_price_rows(later, stored, as_of).count() == 0
    assert new_price_rows(first_batch, stored, as_of).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_flatten_counts_add_up(spark, scale):
    from spreadwatch.plans.core import flatten_run_counts

    r = flatten_run_counts(spark, tables(scale)).first()
    assert r.seen == r.valid + r.rejected
    assert r.inserted <= r.keys <= r.valid


def test_time_helpers_ignore_the_session_zone(spark):
    from pyspark.sql import functions as F

    from spreadwatch.functions.timecols import epoch_seconds, from_epoch_seconds, truncate

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; as a zone-less time it is fine.
        df = spark.createDataFrame([("2024-03-10 02:30:59.9",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        r = df.select(
            epoch_seconds(F.col("t")).alias("s"),
            from_epoch_seconds(epoch_seconds(F.col("t"))).alias("back"),
            truncate(F.col("t"), "hour").alias("hour"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.s == 1710037859
    assert r.back == dt.datetime(2024, 3, 10, 2, 30, 59)
    assert r.hour == dt.datetime(2024, 3, 10, 2, 0)
