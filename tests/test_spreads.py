"""Band edges, inclusive threshold, exact rounding and base symbols."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spreadwatch.functions.spread import reaches, spread_pct
from spreadwatch.functions.symbols import base_symbol
from spreadwatch.operators import detection, flatten, matching

from .builders import empty_opportunities, prices, raw

AS_OF = dt.datetime(2024, 1, 1, 1, 0, 0)


def _band_prices(spark):
    rows = [("BTCUSDT", "binance", "2024-01-01 00:30:00.900", 50000)]
    candles = [
        ("00:28:59", 50050),
        ("00:29:00", 50050),
        ("00:30:00", 50010),
        ("00:30:30", 50025),
        ("00:31:00", 49900),
        ("00:31:01", 50050),
    ]
    rows += [("BTC-USD", "coinbase", f"2024-01-01 {t}", c) for t, c in candles]
    return prices(spark, rows)


def test_band_counts_second_boundaries(spark):
    pairs = matching.match_quotes(_band_prices(spark)).collect()
    diffs = sorted((r.event_ts_b.strftime("%H:%M:%S"), r.ts_diff_seconds) for r in pairs)
    assert diffs == [("00:29:00", 60), ("00:30:00", 0), ("00:30:30", 30), ("00:31:00", 60)]


def test_detection_keeps_three_with_exact_spreads(spark):
    found = detection.detect_arbitrage(_band_prices(spark), empty_opportunities(spark), AS_OF)
    got = sorted((r.event_ts_b.strftime("%H:%M:%S"), r.spread_pct, r.ts_diff_seconds) for r in found.collect())
    assert got == [
        ("00:29:00", Decimal("0.100000"), Decimal("60.00")),
        ("00:30:30", Decimal("0.050000"), Decimal("30.00")),
        ("00:31:00", Decimal("0.200401"), Decimal("60.00")),
    ]
    assert {r.detected_at for r in found.collect()} == {AS_OF}


def _scalar(spark, expr, a, b):
    df = spark.createDataFrame([(Decimal(a), Decimal(b))], "a decimal(28,12), b decimal(28,12)")
    return df.select(expr(F.col("a"), F.col("b")).alias("x")).first().x


def test_threshold_precedes_rounding(spark):
    assert _scalar(spark, lambda a, b: reaches(a, b, 0.05), "100.0499996", "100") is False
    assert _scalar(spark, spread_pct, "100.0499996", "100") == Decimal("0.050000")


def test_multiply_before_dividing(spark):
    assert _scalar(spark, spread_pct, "100.04999946", "100") == Decimal("0.049999")


def test_zero_and_overflowing_prices_have_no_spread(spark):
    assert _scalar(spark, spread_pct, "0", "5") is None
    assert _scalar(spark, spread_pct, "101", "1") is None
    assert _scalar(spark, spread_pct, "100.99", "1") == Decimal("9999.000000")


def test_zero_price_is_not_paired_for_detection(spark):
    p = prices(spark, [("BTCUSDT", "binance", "2024-01-01 00:30:00", 0), ("BTC-USD", "coinbase", "2024-01-01 00:30:00", 5)])
    assert detection.detect_arbitrage(p, empty_opportunities(spark), AS_OF).count() == 0


def test_base_symbols_ignore_quote_currency(spark):
    df = spark.createDataFrame(
        [("binance", "BTCUSDC"), ("coinbase", "BTC-EUR"), ("binance", "USDTBRL"), ("binance", "USDTUSDT"),
         ("coinbase", "NODASH"), ("kraken", "XBTUSD"), ("binance", "btcusdt")],
        "exchange string, symbol string",
    )
    got = [r.b for r in df.select(base_symbol(F.col("exchange"), F.col("symbol")).alias("b")).collect()]
    assert got == ["BTCUSDC", "BTC", "USDTBRL", "USDT", "NODASH", None, "btcusdt"]


def test_lookback_bound_is_inclusive(spark):
    p = prices(
        spark,
        [
            ("BTCUSDT", "binance", "2024-01-01 00:00:00", 100),
            ("BTC-USD", "coinbase", "2024-01-01 00:00:00", 101),
            ("ETHUSDT", "binance", "2023-12-31 23:59:59.999999", 100),
            ("ETH-USD", "coinbase", "2024-01-01 00:00:00", 101),
        ],
    )
    found = detection.detect_arbitrage(p, empty_opportunities(spark), AS_OF)
    assert [r.base_symbol for r in found.collect()] == ["BTC"]


def test_colliding_products_keep_widest_spread(spark):
    p = prices(
        spark,
        [
            ("BTCUSDT", "binance", "2024-01-01 00:30:00", 100),
            ("BTC-USD", "coinbase", "2024-01-01 00:30:10", 101),
            ("BTC-EUR", "coinbase", "2024-01-01 00:30:10", 99),
            ("BTC-GBP", "coinbase", "2024-01-01 00:30:10", 102),
        ],
    )
    rows = detection.detect_arbitrage(p, empty_opportunities(spark), AS_OF).collect()
    assert len(rows) == 1 and rows[0].price_b == Decimal("102")


def test_raising_threshold_gives_a_subset(spark):
    p = _band_prices(spark)
    low = {tuple(r) for r in matching.spread_candidates(p, pct=0.01).collect()}
    high = {tuple(r) for r in matching.spread_candidates(p, pct=0.15).collect()}
    assert high <= low and len(high) < len(low)


def test_stored_key_is_not_detected_again(spark, scratch_dir):
    p = _band_prices(spark)
    first = detection.with_opportunity_id(detection.detect_arbitrage(p, empty_opportunities(spark), AS_OF))
    first.write.parquet(f"{scratch_dir}/opps")
    stored = spark.read.parquet(f"{scratch_dir}/opps")
    assert stored.count() == 3
    assert detection.detect_arbitrage(p, stored, AS_OF).count() == 0
    assert detection.detect_arbitrage(p, stored, AS_OF, pct=0.01).count() == 1


def test_reports_on_empty_tables(spark, scratch_dir):
    from spreadwatch.plans import reports
    from spreadwatch.schemas import TABLE_DDL

    for name, ddl in TABLE_DDL.items():
        spark.createDataFrame([], ddl).write.parquet(f"{scratch_dir}/{name}.parquet")
    kpis = reports.health_kpis(spark, scratch_dir).collect()
    assert [tuple(r) for r in kpis] == [(0, 0, 0, None, 0)]
    fresh = sorted(tuple(r) for r in reports.layer_freshness(spark, scratch_dir).collect())
    assert fresh == [("analytics", 0, None), ("raw", 0, None), ("staging", 0, None)]
    assert reports.live_spread(spark, scratch_dir).count() == 0
    assert reports.top_spreads(spark, scratch_dir).count() == 0


def test_values_at_the_storage_limit_do_not_fail_the_job(spark):
    # 9999.9999996 % rounds to 10000.000000, which decimal(10,6) cannot hold.
    assert _scalar(spark, spread_pct, "100.999999996", "1") is None
    raw_df = raw(spark, [(1, "coinbase", "2024-01-01 00:00:05", '{"product_id": "BTC-USD", "time": 1e30, "close": 1}')])
    assert [r.reason for r in flatten.mapped_rows(raw_df).collect()] == ["bad_number"]
