-- The gap at the next matched pair after each stored opportunity: earliest moment, then narrowest gap.
WITH based AS (
  SELECT exchange, event_ts, CAST(replace(CAST(close_price AS VARCHAR), '.', '') AS HUGEINT) AS scaled, epoch_us(event_ts) // 1000000 AS sec,
         CASE WHEN exchange = 'binance' THEN regexp_replace(symbol, 'USDT$', '') ELSE split_part(symbol, '-', 1) END AS base_symbol
  FROM prices WHERE close_price > 0
), pairs AS (
  SELECT a.base_symbol, a.event_ts AS at_a, b.event_ts AS at_b, abs(a.scaled - b.scaled) AS gap, least(a.scaled, b.scaled) AS low
  FROM based a JOIN based b ON a.base_symbol = b.base_symbol AND abs(a.sec - b.sec) <= 60
  WHERE a.exchange = 'binance' AND b.exchange = 'coinbase'
), later AS (
  SELECT o.id, p.at_a, p.gap, p.low, (2 * p.gap * 100000000 + p.low) // (2 * p.low) AS micro,
         rank() OVER (PARTITION BY o.id ORDER BY p.at_a) AS moment
  FROM opportunities o JOIN pairs p ON p.base_symbol = o.base_symbol AND p.at_a > o.event_ts_a AND p.at_b > o.event_ts_b
), following AS (
  SELECT id, any_value(at_a) AS at_a, min(micro) AS micro, bool_and(gap >= 100 * low) AS wide, bool_and(10000 * gap >= 5 * low) AS still_open
  FROM later WHERE moment = 1 GROUP BY id
)
SELECT o.id, o.base_symbol, o.event_ts_a, o.event_ts_b, f.at_a AS next_event_ts_a,
       CASE WHEN NOT f.wide THEN CAST(CAST(f.micro AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END AS next_spread_pct,
       f.still_open
FROM opportunities o LEFT JOIN following f USING (id)
