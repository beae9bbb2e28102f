"""Repaired, compacted and rebuilt tables, and traced opportunities, against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from spreadwatch.operators import flatten
from spreadwatch.operators.detection import OPPORTUNITY_KEY
from spreadwatch.plans import core, maintenance
from spreadwatch.schemas import OPPORTUNITIES_DDL, RAW_DDL
from spreadwatch.sources.tables import read_by_day, read_table

from .builders import raw, ts
from .conftest import tables

MINUTE = dt.timedelta(seconds=60)
VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def _rows(df):
    return sorted(map(str, df.collect()))


def _finished(spark, d):
    """The last finished observation of every candle."""
    best = {}
    for r in flatten.flatten_candles(read_table(spark, d, "market_ticks_raw")).collect():
        if r.fetched_at >= r.event_ts + MINUTE:
            key, order = (r.symbol, r.event_ts), (r.fetched_at, r.source_row_id)
            if key not in best or order > best[key][0]:
                best[key] = (order, r)
    return {k: r for k, (_, r) in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_settled_candles(spark, scratch_dir, scale):
    d, path = tables(scale), f"{scratch_dir}/settled"
    finished = _finished(spark, d)
    prices = read_table(spark, d, "prices")
    expected, repaired = [], []
    for p in prices.collect():
        found = finished.get((p.symbol, p.event_ts))
        forming = p.exchange == "coinbase" and p.fetched_at < p.event_ts + MINUTE
        if forming:
            values = [found.source_row_id, *(found[c] for c in VALUES)] if found else [None] * 6
            expected.append(str((p.symbol, p.event_ts, p.close_price, *values)))
        new = {c: found[c] for c in maintenance.SETTLED_VALUES} if forming and found else {}
        repaired.append(str(tuple((p.asDict() | new).values())))
    got = maintenance.settle_candles(spark, d, path)
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(expected) and expected
    after = maintenance.read_settled(prices, path)
    assert sorted(str(tuple(r)) for r in after.collect()) == sorted(repaired)
    # What is still unsettled afterwards has no finished candle in raw.
    left = maintenance.unsettled(after).join(maintenance.finished_candles(read_table(spark, d, "market_ticks_raw")), ["symbol", "event_ts"])
    assert left.count() == 0


def test_only_affected_days_are_rewritten(spark, scratch_dir):
    d, path = tables("sf0.01"), f"{scratch_dir}/settled"
    found = maintenance.finished_candles(read_table(spark, d, "market_ticks_raw")).orderBy("event_ts").limit(1)
    prices = read_table(spark, d, "prices")
    maintenance.write_settled_days(prices, found, path)
    days = {r.event_ts.date() for r in read_by_day(spark, path, "prices").collect()}
    assert days == {found.first().event_ts.date()}
    assert maintenance.read_settled(prices, path).count() == prices.count()


def test_compacted_sources_stay_apart(spark, scratch_dir):
    rows = [(k, s, "2024-01-02 03:00:00", "{broken") for k, s in enumerate(["coinbase", "coinbase ", "COINBASE", "", "a/b=c%"])]
    given = raw(spark, rows + [(k + 10, *r[1:]) for k, r in enumerate(rows)])
    loose = spark.createDataFrame([(k, "x", ts("2024-01-02 03:00:00"), "{}", None, None) for k in (20, 21)], RAW_DDL)
    maintenance.write_compacted(given.union(loose), f"{scratch_dir}/once", file_rows=2)
    once = maintenance.read_compacted(spark, f"{scratch_dir}/once")
    assert sorted((r.id, r.source) for r in once.collect()) == [*((k, s) for k, s, *_ in rows), (20, "x"), (21, "x")]
    assert [r.id for r in maintenance.read_compacted(spark, f"{scratch_dir}/once", "coinbase ").collect()] == [1]
    assert maintenance.read_compacted(spark, f"{scratch_dir}/once", since=dt.date(2024, 1, 3)).count() == 0
    maintenance.write_compacted(once.drop("day"), f"{scratch_dir}/twice")
    assert _rows(maintenance.read_compacted(spark, f"{scratch_dir}/twice")) == _rows(once)


def test_compacted_history_gives_the_same_prices(spark, scratch_dir):
    d = tables("odd")
    compacted = maintenance.compact_raw(spark, d, f"{scratch_dir}/raw").drop("day")
    values = [*flatten.PRICE_KEY, *VALUES, "source_row_id"]
    before, after = (flatten.first_writes(flatten.unify_prices(r)).select(*values) for r in (read_table(spark, d, "market_ticks_raw"), compacted))
    assert _rows(before) == _rows(after)


def test_comparison_has_four_outcomes(spark):
    at = ts("2024-01-02 03:00:00")
    row = lambda base, pct: (1, base, "binance", "coinbase", Decimal(1), Decimal(1), Decimal(pct), Decimal(0), at, at, None, None)
    rebuilt = spark.createDataFrame([row("SAME", 2), row("CHANGED", 3), row("MISSING", 1)], OPPORTUNITIES_DDL)
    stored = spark.createDataFrame([row("SAME", 1), row("SAME", 2), row("CHANGED", 2), row("EXTRA", 1)], OPPORTUNITIES_DDL)
    got = maintenance.compare_opportunities(rebuilt, stored).collect()
    assert {r.base_symbol.lower(): r.status for r in got} == {s: s for s in ("same", "changed", "missing", "extra")}


def test_rebuild_from_raw(spark, scratch_dir):
    d = tables("sf0.01")
    got = {tuple(r)[:5]: tuple(r)[5:] for r in maintenance.rebuild_from_raw(spark, d, scratch_dir).collect()}
    spark.createDataFrame([], OPPORTUNITIES_DDL).write.parquet(f"{scratch_dir}/empty/opportunities.parquet")
    read_by_day(spark, f"{scratch_dir}/prices", "prices").write.parquet(f"{scratch_dir}/empty/prices.parquet")
    rebuilt = {tuple(r[c] for c in OPPORTUNITY_KEY): r.spread_pct for r in core.detect_arbitrage_backfill(spark, f"{scratch_dir}/empty").collect()}
    stored = defaultdict(Decimal)
    for r in read_table(spark, d, "opportunities").collect():
        key = tuple(r[c] for c in OPPORTUNITY_KEY)
        stored[key] = max(stored[key], r.spread_pct)
    assert got.keys() == rebuilt.keys() | stored.keys() and rebuilt
    for key, (new, old, status) in got.items():
        assert (new, old) == (rebuilt.get(key), stored.get(key))
        assert status == ("missing" if old is None else "extra" if new is None else "same" if new == old else "changed")
    first = flatten.first_writes(core.unify_prices(spark, d)).select(*flatten.PRICE_KEY, "source_row_id")
    assert _rows(read_by_day(spark, f"{scratch_dir}/prices", "prices").select(*first.columns)) == _rows(first)
