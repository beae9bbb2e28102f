-- Per base asset: count, distinct keys, widest spread, first and last seen.
SELECT base_symbol, count(*) AS rows, count(DISTINCT (exchange_a, exchange_b, event_ts_a, event_ts_b)) AS distinct_keys,
       max(spread_pct) AS max_spread_pct, min(event_ts_a) AS first_event_ts, max(detected_at) AS last_detected_at
FROM opportunities GROUP BY base_symbol
