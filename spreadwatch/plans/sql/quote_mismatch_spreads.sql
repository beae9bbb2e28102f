-- Matched pairs per base asset and candle quote currency, with exact threshold counts.
WITH based AS (
  SELECT symbol, exchange, CAST(replace(CAST(close_price AS VARCHAR), '.', '') AS HUGEINT) AS scaled,
         CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
              WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol,
         epoch_us(event_ts) // 1000000 AS sec
  FROM prices
), pairs AS (
  SELECT a.base_symbol, CASE WHEN contains(b.symbol, '-') THEN substr(b.symbol, instr(b.symbol, '-') + 1) END AS candle_quote,
         abs(a.scaled - b.scaled) AS g, least(a.scaled, b.scaled) AS l
  FROM based a JOIN based b ON a.base_symbol = b.base_symbol AND abs(a.sec - b.sec) <= 60
  WHERE a.exchange = 'binance' AND b.exchange = 'coinbase'
)
SELECT base_symbol, candle_quote, count(*) AS pairs, count(*) FILTER (WHERE 10000 * g >= 5 * l) AS at_threshold,
       max(CASE WHEN g < 100 * l THEN CAST(CAST((2 * g * 100000000 + l) // (2 * l) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END) AS max_spread_pct
FROM pairs WHERE l > 0 GROUP BY 1, 2
