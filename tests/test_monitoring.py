"""Approximate and rank-based monitoring figures, checked against brute force."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from spreadwatch.functions.payload import member_types
from spreadwatch.plans import monitoring

from .builders import raw
from .conftest import tables


def _within_rank(value, ordered, q):
    n = len(ordered)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return any(abs(value - v) < 1e-6 for v in ordered[lo - 1:hi])


def test_detection_latency_matches_brute_force(spark):
    d = tables("sf0.01")
    opps = spark.read.parquet(f"{d}/opportunities.parquet").collect()
    groups = defaultdict(list)
    for o in opps:
        if o.detected_at is None:
            continue
        later = max(o.event_ts_a, o.event_ts_b)
        groups[o.detected_at.replace(minute=0, second=0, microsecond=0)].append((o.detected_at - later).total_seconds())
    got = {r.hour: r for r in monitoring.detection_latency(spark, d).collect()}
    assert set(got) == set(groups)
    for hour, delays in groups.items():
        delays.sort()
        r = got[hour]
        assert r.rows == len(delays) and abs(r.max_s - delays[-1]) < 1e-6
        assert _within_rank(r.p50_s, delays, 0.5) and _within_rank(r.p95_s, delays, 0.95)


def test_latency_percentiles_match_brute_force(spark):
    d = tables("sf0.01")
    raw = spark.read.parquet(f"{d}/market_ticks_raw.parquet").collect()
    groups = defaultdict(list)
    for r in raw:
        if r.ingested_at is not None:
            groups[r.source].append((r.ingested_at - r.fetched_at).total_seconds())
    got = {r.source: r for r in monitoring.ingest_latency_percentiles_approx(spark, d).collect()}
    assert set(got) == set(groups)
    for source, lat in groups.items():
        lat.sort()
        r = got[source]
        assert r.rows == len(lat)
        assert _within_rank(r.p50_s, lat, 0.5) and _within_rank(r.p95_s, lat, 0.95) and _within_rank(r.p99_s, lat, 0.99)


def test_distinct_symbols_within_five_percent(spark):
    import json

    d = tables("sf0.01")
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in spark.read.parquet(f"{d}/market_ticks_raw.parquet").collect():
        try:
            obj = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        sym = obj.get("symbol") if isinstance(obj.get("symbol"), str) else obj.get("product_id")
        if isinstance(sym, str):
            exact[(r.fetched_at.date(), r.source)].add(sym)
            rows[(r.fetched_at.date(), r.source)] += 1
    got = {(r.day, r.source): r for r in monitoring.distinct_symbols_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for k, syms in exact.items():
        assert got[k].rows == rows[k]
        assert abs(got[k].symbols - len(syms)) <= 0.05 * len(syms)


def _profile(rows):
    """Payload profile of (id, source, day, payload) rows by Python's JSON reader."""
    import json

    class Members(list):
        pass

    def refuse(_):
        raise ValueError

    kinds = {Members: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    kind = lambda value: kinds.get(type(value), "number")
    ids = defaultdict(list)
    for i, source, day, payload in rows:
        try:
            value = json.loads(payload, object_pairs_hook=Members, parse_constant=refuse)
            found = {("$", kind(value))}
            if isinstance(value, Members):
                found |= {(f"$.{name}", kind(member)) for name, member in value}
        except ValueError:
            found = {("$", "invalid")}
        for path, name in found:
            ids[(day, source, path, name)].append(i)
    return {(*key, len(found), min(found)) for key, found in ids.items()}


def test_payload_profile_matches_brute_force(spark):
    for scale in ("sf0.01", "odd"):
        rows = spark.read.parquet(f"{tables(scale)}/market_ticks_raw.parquet").collect()
        got = [tuple(r) for r in monitoring.payload_profile(spark, tables(scale)).collect()]
        assert len(got) == len(set(got))
        assert set(got) == _profile([(r.id, r.source, r.fetched_at.date(), r.payload) for r in rows])


def test_payload_profile_of_unusual_texts(spark, scratch_dir):
    # Made-up payloads: repeated, escaped and blank names, strings that look like other values, broken texts.
    payloads = [
        '{"a": 1, "a": "1", "a": 2, "A": null, " a ": true, "": false}',
        r'{"a": "{", "q\"uote": "s", "back\\": [1, "]"], "n": {"x": 1, "x": 2}, "e": ""}',
        '{"deep": [{"a": ":"}], "n": -1.5e3, "t": "true", "nothing": "null"}',
        " [1, 2] ", '"text"', '""', "null", " 12", "true", "{}", "\n{}\n", '"' + r"\n" * 50_000 + '"',
        "", " ", "{} {}", "1, 2", "NaN", '{"a": NaN}', "{'a': 1}", '{"a": 1,}', '{"a"}', '"open', "[1", "1]", "], [", "01", "nul", '{"a": 1} x', "\\",
    ]
    raw(spark, [(i, "binance", "2024-01-02 03:00:00", p) for i, p in enumerate(payloads)]).write.parquet(f"{scratch_dir}/market_ticks_raw.parquet")
    for n, payload in enumerate(payloads):
        expected = _profile([(n, "binance", None, payload)])
        rows = spark.read.parquet(f"{scratch_dir}/market_ticks_raw.parquet").filter(f"id = {n}")
        found = rows.select(F.inline(member_types(F.col("payload")))).collect()
        assert {tuple(r) for r in found} == {row[2:4] for row in expected}, payload[:80]
    got = {tuple(r)[1:] for r in monitoring.payload_profile(spark, scratch_dir).collect()}
    assert got == {row[1:] for row in _profile([(i, "binance", None, p) for i, p in enumerate(payloads)])}
