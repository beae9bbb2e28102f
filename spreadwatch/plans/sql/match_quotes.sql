-- Every ticker/candle pair of one base asset within 60 whole epoch seconds.
WITH based AS (
  SELECT symbol, exchange, event_ts, close_price,
         CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
              WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol,
         epoch_us(event_ts) // 1000000 AS sec
  FROM prices
)
SELECT a.base_symbol, a.symbol AS symbol_a, b.symbol AS symbol_b, a.event_ts AS event_ts_a, b.event_ts AS event_ts_b,
       a.close_price AS price_a, b.close_price AS price_b, CAST(abs(a.sec - b.sec) AS INTEGER) AS ts_diff_seconds
FROM based a JOIN based b ON a.base_symbol = b.base_symbol AND abs(a.sec - b.sec) <= 60
WHERE a.exchange = 'binance' AND b.exchange = 'coinbase'
