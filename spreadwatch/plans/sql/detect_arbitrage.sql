-- Trailing-hour detection (both sides at or after the latest event time minus one hour): candidates, one per logical key (widest spread,
-- then lowest candle price), minus keys already stored; detected_at is the
-- latest event time in prices.
WITH based AS (
  SELECT symbol, exchange, event_ts, close_price,
         CAST(replace(CAST(close_price AS VARCHAR), '.', '') AS HUGEINT) AS scaled,
         CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
              WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol,
         epoch_us(event_ts) // 1000000 AS sec
  FROM prices WHERE event_ts >= (SELECT max(event_ts) FROM prices) - INTERVAL 1 HOUR
), pairs AS (
  SELECT a.base_symbol, a.event_ts AS event_ts_a, b.event_ts AS event_ts_b, a.close_price AS price_a, b.close_price AS price_b,
         abs(a.scaled - b.scaled) AS gap, least(a.scaled, b.scaled) AS low, abs(a.sec - b.sec) AS diff
  FROM based a JOIN based b ON a.base_symbol = b.base_symbol AND abs(a.sec - b.sec) <= 60
  WHERE a.exchange = 'binance' AND b.exchange = 'coinbase'
), priced AS (
  SELECT *, (2 * gap * 100000000 + low) // (2 * low) AS micro
  FROM pairs WHERE low > 0 AND 10000 * gap >= 5 * low AND gap < 100 * low
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY base_symbol, event_ts_a, event_ts_b ORDER BY micro DESC, price_b, price_a) AS rn
  FROM priced
)
SELECT r.base_symbol, 'binance' AS exchange_a, 'coinbase' AS exchange_b, r.price_a, r.price_b,
       CAST(CAST(r.micro AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) AS spread_pct,
       CAST(abs(r.price_a - r.price_b) AS DECIMAL(28,12)) AS spread_abs,
       r.event_ts_a, r.event_ts_b, CAST(r.diff AS DECIMAL(10,2)) AS ts_diff_seconds,
       (SELECT max(event_ts) FROM prices) AS detected_at
FROM ranked r
WHERE r.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM opportunities o
  WHERE o.base_symbol = r.base_symbol AND o.exchange_a = 'binance' AND o.exchange_b = 'coinbase'
    AND o.event_ts_a = r.event_ts_a AND o.event_ts_b = r.event_ts_b)
