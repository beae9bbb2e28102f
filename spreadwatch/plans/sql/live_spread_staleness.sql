-- Seconds between the latest ticker and candle observation of each asset.
WITH based AS (
  SELECT *, CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
                 WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol
  FROM prices
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, base_symbol ORDER BY event_ts DESC, symbol, close_price) AS rn
    FROM based WHERE base_symbol IS NOT NULL) WHERE rn = 1
), wide AS (
  SELECT base_symbol, max(event_ts) FILTER (WHERE exchange = 'binance') AS latest_ts_a,
         max(event_ts) FILTER (WHERE exchange = 'coinbase') AS latest_ts_b
  FROM latest GROUP BY base_symbol
)
SELECT base_symbol, latest_ts_a, latest_ts_b,
       CAST(abs(epoch_us(latest_ts_a) // 1000000 - epoch_us(latest_ts_b) // 1000000) AS BIGINT) AS gap_seconds,
       abs(epoch_us(latest_ts_a) // 1000000 - epoch_us(latest_ts_b) // 1000000) > 60 AS stale
FROM wide WHERE latest_ts_a IS NOT NULL AND latest_ts_b IS NOT NULL
