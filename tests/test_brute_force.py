"""Jobs without an SQL statement of their result, checked against direct Python computations."""

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from spreadwatch.operators import flatten
from spreadwatch.plans import analytics, monitoring, replay

from .conftest import tables

D = tables("sf0.01")


def _base(exchange, symbol):
    if exchange == "binance":
        return symbol[:-4] if symbol.endswith("USDT") else symbol
    if exchange == "coinbase":
        return symbol.split("-", 1)[0]
    return None


def _sec(t):
    return math.floor((t - dt.datetime(1970, 1, 1)).total_seconds())


def test_poll_gaps(spark):
    symbols = {r.id: r.symbol for r in flatten.mapped_rows(spark.read.parquet(f"{D}/market_ticks_raw.parquet")).collect()}
    times = defaultdict(set)
    for r in spark.read.parquet(f"{D}/market_ticks_raw.parquet").collect():
        if r.source in ("binance", "coinbase") and symbols.get(r.id) is not None:
            times[(r.source, symbols[r.id])].add(r.fetched_at)
    expected = set()
    for (source, symbol), ts in times.items():
        ordered = sorted(ts)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).total_seconds() > 600:
                expected.add((source, symbol, a, b, int((b - a).total_seconds())))
    got = {tuple(r) for r in monitoring.poll_gaps(spark, D).collect()}
    assert got == expected


def _pairs(spark):
    prices = [r for r in spark.read.parquet(f"{D}/prices.parquet").collect()]
    a = [p for p in prices if p.exchange == "binance"]
    b = [p for p in prices if p.exchange == "coinbase"]
    by_base = defaultdict(list)
    for p in b:
        by_base[_base(p.exchange, p.symbol)].append(p)
    for x in a:
        for y in by_base.get(_base(x.exchange, x.symbol), []):
            if abs(_sec(x.event_ts) - _sec(y.event_ts)) <= 60:
                yield x, y


def test_spread_percentiles_within_rank_bounds(spark):
    groups = defaultdict(list)
    for x, y in _pairs(spark):
        low = min(x.close_price, y.close_price)
        if low > 0:
            groups[_base(x.exchange, x.symbol)].append(float(abs(x.close_price - y.close_price)) * 100 / float(low))
    got = {r.base_symbol: r for r in analytics.spread_percentiles_approx(spark, D).collect()}
    assert set(got) == set(groups)
    for base, s in groups.items():
        s.sort()
        n = len(s)
        assert got[base].pairs == n
        for q, v in ((0.5, got[base].p50), (0.9, got[base].p90), (0.99, got[base].p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert any(abs(v - c) <= 1e-9 * max(1.0, abs(c)) for c in s[lo - 1:hi]), (base, q)


def test_replay_flatten_by_arrival(spark):
    raw = spark.read.parquet(f"{D}/market_ticks_raw.parquet")
    loads = {r.id: r.ingested_at for r in raw.collect()}
    rows = flatten.price_rows(flatten.mapped_rows(raw)).collect()
    batches = defaultdict(list)
    for r in rows:
        t = loads[r.source_row_id]
        batches[None if t is None else t.replace(second=0, microsecond=0)].append(r)
    seen = {(r.symbol, r.exchange, r.event_ts) for r in spark.read.parquet(f"{D}/prices.parquet").collect()}
    expected = {}
    for minute in sorted(batches, key=lambda m: (m is None, m or dt.datetime.min)):
        best = {}
        for r in batches[minute]:
            k = (r.symbol, r.exchange, r.event_ts)
            if k not in best or (r.fetched_at, r.source_row_id) < (best[k].fetched_at, best[k].source_row_id):
                best[k] = r
        for k, r in best.items():
            if k not in seen:
                seen.add(k)
                expected[k] = (r.close_price, r.source_row_id, minute)
    got = {(r.symbol, r.exchange, r.event_ts): (r.close_price, r.source_row_id, r.batch_minute)
           for r in replay.replay_flatten_by_arrival(spark, D).collect()}
    assert got == expected


def _ceil_minute(t):
    m = t.replace(second=0, microsecond=0)
    return m if m == t else m + dt.timedelta(minutes=1)


def test_replay_detection_by_arrival(spark):
    expected = {}
    for x, y in _pairs(spark):
        low = min(x.close_price, y.close_price)
        gap = abs(x.close_price - y.close_price)
        if low <= 0 or 100 * gap < Decimal("0.05") * low or gap >= 100 * low:
            continue
        ins = [t for t in (x.inserted_at, y.inserted_at) if t is not None]
        visible = max(ins) if ins else max(x.event_ts, y.event_ts)
        t = _ceil_minute(visible)
        if t > min(x.event_ts, y.event_ts) + dt.timedelta(hours=1):
            continue
        pct = (gap * 100 / low).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        key = (_base(x.exchange, x.symbol), x.event_ts, y.event_ts)
        cand = (pct, y.close_price, x.close_price, t)
        old = expected.get(key)
        if old is None or (-cand[0], cand[1], cand[2]) < (-old[0], old[1], old[2]):
            expected[key] = cand
    got = {(r.base_symbol, r.event_ts_a, r.event_ts_b): (r.spread_pct, r.price_b, r.price_a, r.first_detected_at)
           for r in replay.replay_detection_by_arrival(spark, D).collect()}
    assert got == expected
