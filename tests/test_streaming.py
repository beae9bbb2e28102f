"""Streams: restarts load nothing twice, replays insert nothing, pairs span increments."""

import datetime as dt
import json
import os

from spreadwatch.schemas import PRICES_DDL, RAW_DDL
from spreadwatch.sources.tables import read_by_day
from spreadwatch.streaming import incremental, stateful

from .builders import raw, ts

def _landing_file(root, name, lines):
    path = f"{root}/raw/binance/year=2024/month=01/day=01/hour=00/{name}.jsonl"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines))

def _line(symbol, price):
    # Made-up envelope for the test.
    payload = {"symbol": symbol, "lastPrice": str(price)}
    return json.dumps({"source": "binance", "fetched_at": "2024-01-01T00:00:05.000001+00:00", "payload": payload})

def _run(q):
    q.awaitTermination()
    assert q.exception() is None

def _raw_batch(spark, folder, rows):
    # One file per arrival: with one file per trigger, the order of several
    # files would decide which copy of a candle is written first.
    raw(spark, rows).coalesce(1).write.mode("append").parquet(folder)

def _ticker(i, fetched, price):
    return (i, "binance", fetched, json.dumps({"symbol": "BTCUSDT", "lastPrice": str(price)}))

def _candle(i, fetched, minute_epoch, price):
    return (i, "coinbase", fetched, json.dumps({"product_id": "BTC-USD", "time": minute_epoch, "close": price}))

def test_pair_split_across_increments_is_found_once(spark, scratch_dir):
    src, prices, opps, ck = (f"{scratch_dir}/{n}" for n in ("raw", "prices", "opps", "ck"))
    t = int((dt.datetime(2024, 1, 1, 0, 0) - dt.datetime(1970, 1, 1)).total_seconds())

    def run():
        changes = incremental.raw_changes(spark, src, 1)
        _run(incremental.incremental_opportunities(changes, prices, opps, ck, clock=incremental.latest_load_clock))

    _raw_batch(spark, src, [_ticker(1, "2024-01-01 00:00:05", 100)])
    run()
    _raw_batch(spark, src, [_candle(2, "2024-01-01 00:01:07", t, 101), _candle(3, "2024-01-01 00:01:07", t, 100.01)])
    run()
    run()
    found = read_by_day(spark, opps, "opportunities").collect()
    assert [(r.base_symbol, float(r.price_b)) for r in found] == [("BTC", 101.0)]
    stored = read_by_day(spark, prices, "prices")
    assert stored.count() == 2
    assert stored.groupBy("symbol", "exchange", "event_ts").count().filter("count > 1").count() == 0

def test_change_feed_delivers_each_row_once(spark, scratch_dir):
    src, sink, ck = (f"{scratch_dir}/{n}" for n in ("raw", "sink", "ck"))
    _raw_batch(spark, src, [_ticker(1, "2024-01-01 00:00:05", 1), _ticker(2, "2024-01-01 00:00:05", 1)])
    _run(incremental.change_feed(incremental.raw_changes(spark, src), sink, ck))
    _raw_batch(spark, src, [_ticker(3, "2024-01-01 00:05:05", 2)])
    _run(incremental.change_feed(incremental.raw_changes(spark, src), sink, ck))
    _run(incremental.change_feed(incremental.raw_changes(spark, src), sink, ck))
    ids = sorted(r.id for r in spark.read.schema(RAW_DDL + ", batch_id bigint").parquet(sink).collect())
    assert ids == [1, 2, 3]

def test_first_candle_survives_later_copies_and_restarts(spark, scratch_dir):
    src, sink, ck = (f"{scratch_dir}/{n}" for n in ("raw", "sink", "ck"))
    t = 1700000000

    def run():
        _run(stateful.run_updates(stateful.first_candles(incremental.raw_changes(spark, src, 1)), stateful.merge_first_candles, sink, ck))

    _raw_batch(spark, src, [_candle(5, "2024-01-01 00:00:07", t, 10), _candle(4, "2024-01-01 00:00:07", t, 11)])
    run()
    _raw_batch(spark, src, [_candle(9, "2024-01-01 00:05:07", t, 12), _candle(10, "2024-01-01 00:05:07", t + 60, 13)])
    run()
    rows = sorted((r.candle_start, float(r.close_price), r.source_row_id) for r in stateful.current_first_candles(spark, sink).collect())
    assert rows == [(ts("2023-11-14 22:13:20"), 11.0, 4), (ts("2023-11-14 22:14:20"), 13.0, 10)]

def test_latest_price_ignores_late_older_rows(spark, scratch_dir):
    src, sink, ck = (f"{scratch_dir}/{n}" for n in ("prices", "sink", "ck"))

    def add(symbol, when, close):
        t = ts(when)
        spark.createDataFrame([(symbol, "binance", t, None, None, None, close, None, t, 1, t)], PRICES_DDL).write.mode(
            "append"
        ).parquet(src)
        _run(stateful.run_updates(stateful.latest_prices(stateful.stream_table(spark, src, PRICES_DDL, 1)), stateful.merge_latest_prices, sink, ck))

    from decimal import Decimal

    add("BTCUSDT", "2024-01-01 00:10:00", Decimal("2"))
    add("BTCUSDT", "2024-01-01 00:05:00", Decimal("1"))
    rows = stateful.current_latest_prices(spark, sink).collect()
    assert [(r.base_symbol, r.close_price, r.event_ts) for r in rows] == [("BTC", Decimal("2"), ts("2024-01-01 00:10:00"))]
    spread = stateful.current_live_spread(spark, sink).collect()
    assert spread[0].coinbase_price is None and spread[0].spread_pct is None

def test_hourly_counts_do_not_double_count_across_restarts(spark, scratch_dir):
    src, sink, ck = (f"{scratch_dir}/{n}" for n in ("raw", "sink", "ck"))

    def run():
        _run(stateful.run_updates(stateful.hourly_ingest_counts(incremental.raw_changes(spark, src)), stateful.merge_hourly_ingest_counts, sink, ck))

    _raw_batch(spark, src, [_ticker(1, "2024-01-01 00:00:05", 1), _ticker(2, "2024-01-01 01:00:05", 1)])
    run()
    run()
    _raw_batch(spark, src, [_ticker(3, "2024-01-01 00:30:05", 1)])
    run()
    got = sorted((r.hour_bucket, r.records_ingested) for r in stateful.current_hourly_ingest_counts(spark, sink).collect())
    assert got == [(ts("2024-01-01 00:00:00"), 2), (ts("2024-01-01 01:00:00"), 1)]
