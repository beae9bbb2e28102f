-- Price keys held by more than one row.
SELECT symbol, exchange, event_ts, count(*) AS rows, count(DISTINCT close_price) AS distinct_closes,
       min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at,
       arg_min(close_price, (fetched_at, inserted_at IS NULL, inserted_at, close_price)) AS kept_close
FROM prices GROUP BY symbol, exchange, event_ts HAVING count(*) > 1
