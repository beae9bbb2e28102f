"""Alerts follow the prices, whatever order, repeats and restarts they come with."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from spreadwatch.streaming import alerts, segments

from .builders import prices


def expected_alerts(rows, pct=Fraction(5, 100)):
    """Alerts of (symbol, exchange, time text, close) rows, from all pairs."""
    second = lambda t: int((dt.datetime.fromisoformat(t).replace(microsecond=0) - dt.datetime(1970, 1, 1)).total_seconds())
    gaps = defaultdict(dict)
    for symbol, exchange, at, a in rows:
        for product, other, minute, b in rows:
            same = (exchange, other) == ("binance", "coinbase") and symbol.removesuffix("USDT") == product.split("-")[0]
            if same and abs(second(at) - second(minute)) <= 60 and min(a, b) > 0:
                gap = 100 * abs(Fraction(a) - Fraction(b)) / min(Fraction(a), Fraction(b))
                moments = gaps[symbol.removesuffix("USDT")]
                moment = dt.datetime.fromisoformat(at)
                moments[moment] = min(gap, moments.get(moment, gap))
    found = []
    for base, moments in gaps.items():
        current = None
        for moment in sorted(moments):
            if moments[moment] < pct:
                if current:
                    current[2] = moment
                current = None
            elif current:
                current[3:] = [current[3] + 1, max(current[4], moments[moment])]
            else:
                current = [base, moment, None, 1, moments[moment]]
                found.append(current)
    rounded = lambda gap: (Decimal(gap.numerator) / gap.denominator).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return {(*alert[:4], None if alert[4] >= 10000 else rounded(alert[4])) for alert in found}


def test_alerts_of_shuffled_late_and_repeated_prices(spark, scratch_dir):
    random.seed(5)
    rows = []
    for base in ("A", "B"):
        # Polls around two full hours, each at a made-up price; some agree exactly, some are far apart.
        for minute in range(0, 150, 3):
            at = dt.datetime(2024, 1, 2, 3) + dt.timedelta(minutes=minute)
            rows.append((f"{base}USDT", "binance", str(at + dt.timedelta(seconds=random.choice([0, 59.5, 61]))), random.choice([100, 101, 0])))
            rows.append((f"{base}-USD", "coinbase", str(at), Decimal(random.choice(["100", "100.05", "100.04", "0.5", "101"]))))
    rows.append(("C", "other", "2024-01-02 03:00:00", 1))
    shuffled = random.sample(rows, len(rows))
    source, sink, checkpoint = (f"{scratch_dir}/{name}" for name in ("prices", "alerts", "checkpoint"))
    seen = []
    for arrival in (shuffled[:90], shuffled[90:150], shuffled[140:], shuffled[:20]):
        seen += arrival
        prices(spark, arrival).coalesce(1).write.mode("append").parquet(source)
        alerts.gap_alerts(spark, source, sink, checkpoint, fanout=2).awaitTermination()
        assert {tuple(r) for r in alerts.current_alerts(spark, sink, 2).collect()} == expected_alerts(list(set(seen)))
    assert len(segments.segments(spark, sink, 2)) == 1


def test_an_alert_opens_closes_and_is_split_by_a_late_price(spark, scratch_dir):
    source, sink, checkpoint = (f"{scratch_dir}/{name}" for name in ("prices", "alerts", "checkpoint"))

    def after(*rows):
        prices(spark, rows).coalesce(1).write.mode("append").parquet(source)
        alerts.gap_alerts(spark, source, sink, checkpoint).awaitTermination()
        found = alerts.current_alerts(spark, sink).orderBy("opened_at").collect()
        return [(f"{r.opened_at:%H:%M}", r.closed_at and f"{r.closed_at:%H:%M}", r.moments, r.max_gap_pct) for r in found]

    ticker = lambda at, price: ("AUSDT", "binance", f"2024-01-02 {at}:00", price)
    candle = lambda at, price: ("A-USD", "coinbase", f"2024-01-02 {at}:00", price)
    assert after(candle("03:00", 1)) == []
    assert after(ticker("03:00", 2), ticker("09:00", 200), candle("09:00", 1)) == [("03:00", None, 2, None)]
    assert after(ticker("12:00", 1), candle("12:00", 1)) == [("03:00", "12:00", 2, None)]
    assert after(ticker("05:00", 1), candle("05:00", 1)) == [("03:00", "05:00", 1, 100), ("09:00", "12:00", 1, None)]
