-- Base assets stored under one exchange only.
WITH based AS (
  SELECT *, CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
                 WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol
  FROM prices
), per_exchange AS (
  SELECT base_symbol, exchange, count(DISTINCT symbol) AS symbols, count(*) AS rows, max(event_ts) AS last_event_ts
  FROM based WHERE base_symbol IS NOT NULL GROUP BY base_symbol, exchange
)
SELECT p.base_symbol, p.exchange, p.symbols, p.rows, p.last_event_ts
FROM per_exchange p
WHERE (SELECT count(*) FROM per_exchange q WHERE q.base_symbol = p.base_symbol) = 1
