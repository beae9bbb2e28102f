-- Matched pairs reaching 0.05 percent, priced with exact integer arithmetic:
-- prices are scaled by 10^12 to HUGEINT; spread_pct in millionths is
-- (2 * gap * 10^8 + low) // (2 * low), i.e. rounded half-up.
WITH based AS (
  SELECT symbol, exchange, event_ts, close_price,
         CAST(replace(CAST(close_price AS VARCHAR), '.', '') AS HUGEINT) AS scaled,
         CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
              WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol,
         epoch_us(event_ts) // 1000000 AS sec
  FROM prices
), pairs AS (
  SELECT a.base_symbol, a.event_ts AS event_ts_a, b.event_ts AS event_ts_b, a.close_price AS price_a, b.close_price AS price_b,
         abs(a.scaled - b.scaled) AS gap, least(a.scaled, b.scaled) AS low, abs(a.sec - b.sec) AS diff
  FROM based a JOIN based b ON a.base_symbol = b.base_symbol AND abs(a.sec - b.sec) <= 60
  WHERE a.exchange = 'binance' AND b.exchange = 'coinbase'
)
SELECT base_symbol, event_ts_a, event_ts_b, price_a, price_b,
       CAST(abs(price_a - price_b) AS DECIMAL(28,12)) AS spread_abs,
       CAST(CAST((2 * gap * 100000000 + low) // (2 * low) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) AS spread_pct,
       CAST(diff AS DECIMAL(10,2)) AS ts_diff_seconds
FROM pairs
WHERE low > 0 AND 10000 * gap >= 5 * low AND gap < 100 * low
