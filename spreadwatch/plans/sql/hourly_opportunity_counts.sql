-- Opportunities and widest spread per base asset and detection hour.
SELECT base_symbol, date_trunc('hour', detected_at) AS hour, count(*) AS rows,
       count(DISTINCT (exchange_a, exchange_b, event_ts_a, event_ts_b)) AS distinct_keys, max(spread_pct) AS max_spread_pct
FROM opportunities WHERE detected_at IS NOT NULL GROUP BY 1, 2
