-- Distinct base assets priced in the six hours up to the latest event time.
SELECT DISTINCT base_symbol FROM (
  SELECT CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
              WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol
  FROM prices WHERE event_ts >= (SELECT max(event_ts) FROM prices) - INTERVAL 6 HOUR)
WHERE base_symbol IS NOT NULL ORDER BY base_symbol
