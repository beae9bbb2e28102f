-- Matched pairs per base asset reaching each threshold (exact comparison).
WITH based AS (
  SELECT exchange, CAST(replace(CAST(close_price AS VARCHAR), '.', '') AS HUGEINT) AS scaled,
         CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
              WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol,
         epoch_us(event_ts) // 1000000 AS sec
  FROM prices
), pairs AS (
  SELECT a.base_symbol, abs(a.scaled - b.scaled) AS g, least(a.scaled, b.scaled) AS l
  FROM based a JOIN based b ON a.base_symbol = b.base_symbol AND abs(a.sec - b.sec) <= 60
  WHERE a.exchange = 'binance' AND b.exchange = 'coinbase'
)
SELECT base_symbol, count(*) AS pairs,
       count(*) FILTER (WHERE 10000 * g >= 2 * l) AS at_002,
       count(*) FILTER (WHERE 10000 * g >= 5 * l) AS at_005,
       count(*) FILTER (WHERE 1000 * g >= 1 * l) AS at_010,
       count(*) FILTER (WHERE 1000 * g >= 2 * l) AS at_020,
       count(*) FILTER (WHERE 1000 * g >= 5 * l) AS at_050,
       count(*) FILTER (WHERE 100 * g >= 1 * l) AS at_100
FROM pairs WHERE l > 0 GROUP BY base_symbol
