-- Matched pairs per asset, gaps among them, and those whose candle was fetched before its minute was over.
WITH based AS (
  SELECT exchange, event_ts, fetched_at, close_price, epoch_us(event_ts) // 1000000 AS sec,
         CASE WHEN exchange = 'binance' THEN regexp_replace(symbol, 'USDT$', '') ELSE split_part(symbol, '-', 1) END AS base_symbol
  FROM prices WHERE close_price > 0
), pairs AS (
  SELECT a.base_symbol, b.fetched_at < b.event_ts + INTERVAL 60 SECOND AS forming,
         10000 * abs(a.close_price - b.close_price) >= 5 * least(a.close_price, b.close_price) AS gap
  FROM based a JOIN based b ON a.base_symbol = b.base_symbol AND abs(a.sec - b.sec) <= 60
  WHERE a.exchange = 'binance' AND b.exchange = 'coinbase'
)
SELECT base_symbol, count(*) AS pairs, count(*) FILTER (gap) AS gaps,
       count(*) FILTER (forming) AS forming_pairs, count(*) FILTER (forming AND gap) AS forming_gaps
FROM pairs GROUP BY base_symbol
