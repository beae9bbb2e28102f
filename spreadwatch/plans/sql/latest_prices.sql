-- Newest price per exchange and base asset; ties to lowest symbol, then close.
WITH based AS (
  SELECT *, CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
                 WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol
  FROM prices
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, base_symbol ORDER BY event_ts DESC, symbol, close_price) AS rn
  FROM based WHERE base_symbol IS NOT NULL
)
SELECT base_symbol, exchange, close_price, event_ts FROM ranked WHERE rn = 1 ORDER BY base_symbol, exchange
