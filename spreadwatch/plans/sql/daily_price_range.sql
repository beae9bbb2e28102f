-- Per day, exchange and symbol: count, lowest, highest and last close.
SELECT CAST(event_ts AS DATE) AS day, exchange, symbol, count(*) AS rows, min(close_price) AS low_close,
       max(close_price) AS high_close, arg_max(close_price, (event_ts, -close_price)) AS last_close,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM prices GROUP BY 1, 2, 3
