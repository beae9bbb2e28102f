-- The 20 widest stored spreads, ranked.
SELECT CAST(row_number() OVER (ORDER BY spread_pct DESC, base_symbol, exchange_a, exchange_b, event_ts_a, event_ts_b, id) AS INTEGER) AS rank,
       base_symbol, price_a, price_b, spread_pct, ts_diff_seconds, detected_at
FROM opportunities
ORDER BY spread_pct DESC, base_symbol, exchange_a, exchange_b, event_ts_a, event_ts_b, id LIMIT 20
