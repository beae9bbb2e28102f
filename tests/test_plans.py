"""Physical plans: joins are keyed, no Python runs per row, windows reach the scan."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spreadwatch.operators import matching
from spreadwatch.plans import core, reports

from .builders import prices
from .conftest import tables


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_band_join_is_keyed_on_asset_and_bucket(spark):
    plan = _plan(core.match_quotes(spark, tables("sf0.001")))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    assert "bucket" in plan


def test_trailing_window_is_pushed_to_the_scan(spark):
    as_of = dt.datetime(2026, 2, 2, 1, 0)
    plan = _plan(core.detect_arbitrage(spark, tables("sf0.001"), as_of=as_of))
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert sum("GreaterThanOrEqual(event_ts,2026-02-02T00:00)" in line for line in scans) == 2
    assert any("GreaterThanOrEqual(event_ts_a,2026-02-02T00:00)" in line for line in scans)


def test_latest_price_combines_map_side(spark):
    plan = _plan(reports.latest_prices(spark, tables("sf0.001")))
    assert "Window" not in plan.split("TakeOrdered")[0] or "partial_" in plan
    assert "partial_min_by" in plan


EPOCH = dt.datetime(2024, 1, 1)
observation = st.tuples(st.sampled_from(["AUSDT", "A-USD", "BUSDT", "B-EUR"]), st.integers(0, 400), st.integers(0, 999999))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(observation, min_size=1, max_size=25), tolerance=st.sampled_from([0, 1, 30, 60]))
def test_bucketed_band_join_equals_plain_band_join(spark, rows, tolerance):
    data = []
    for symbol, sec, micros in rows:
        exchange = "binance" if symbol.endswith("USDT") else "coinbase"
        t = EPOCH + dt.timedelta(seconds=sec, microseconds=micros)
        data.append((symbol, exchange, t.isoformat(sep=" "), 1))
    got = sorted((r.symbol_a, r.symbol_b, r.event_ts_a, r.event_ts_b) for r in matching.match_quotes(prices(spark, data), tolerance).collect())
    parsed = [(s, e, dt.datetime.fromisoformat(t)) for s, e, t, _ in data]
    expected = sorted(
        (sa, sb, ta, tb)
        for sa, ea, ta in parsed if ea == "binance"
        for sb, eb, tb in parsed if eb == "coinbase"
        if sa[:-4] == sb.split("-")[0]
        and abs(int((ta - EPOCH).total_seconds() // 1) - int((tb - EPOCH).total_seconds() // 1)) <= tolerance
    )
    assert got == expected
