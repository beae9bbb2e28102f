-- Hourly candles per product; of repeated candle rows the first stored one counts.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, event_ts
    ORDER BY inserted_at NULLS LAST, close_price, volume NULLS LAST, open_price NULLS LAST, high_price NULLS LAST, low_price NULLS LAST
  ) AS rn
  FROM prices WHERE exchange = 'coinbase'
)
SELECT symbol, date_trunc('hour', event_ts) AS hour,
       first(open_price ORDER BY event_ts) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY event_ts) AS close_price,
       sum(volume) AS volume, count(*) AS minutes
FROM ranked WHERE rn = 1
GROUP BY ALL
