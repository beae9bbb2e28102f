-- The 100 most recent detections, ranked.
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC NULLS LAST, base_symbol, exchange_a, exchange_b, event_ts_a, event_ts_b, id) AS INTEGER) AS rank,
       base_symbol, exchange_a, price_a, exchange_b, price_b, spread_pct, ts_diff_seconds, detected_at
FROM opportunities
ORDER BY detected_at DESC NULLS LAST, base_symbol, exchange_a, exchange_b, event_ts_a, event_ts_b, id LIMIT 100
