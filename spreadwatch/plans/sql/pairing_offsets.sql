-- Tickers paired with candles of the same asset some whole minutes earlier or later.
WITH based AS (
  SELECT exchange, symbol, close_price, epoch_us(event_ts) // 60000000 AS minute,
         CASE WHEN exchange = 'binance' THEN regexp_replace(symbol, 'USDT$', '') ELSE split_part(symbol, '-', 1) END AS base_symbol
  FROM prices WHERE close_price > 0
), pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, CAST(b.minute - a.minute AS INTEGER) AS offset_minutes,
         abs(a.close_price - b.close_price) AS gap, least(a.close_price, b.close_price) AS low
  FROM based a JOIN based b ON a.base_symbol = b.base_symbol AND b.minute BETWEEN a.minute - 5 AND a.minute + 5
  WHERE a.exchange = 'binance' AND b.exchange = 'coinbase'
)
SELECT symbol_a, symbol_b, offset_minutes, count(*) AS pairs, count(*) FILTER (10000 * gap >= 5 * low) AS gaps,
       quantile_disc(CAST(gap AS DOUBLE) * 100 / CAST(low AS DOUBLE), 0.5) AS median_gap_pct
FROM pairs GROUP BY ALL
