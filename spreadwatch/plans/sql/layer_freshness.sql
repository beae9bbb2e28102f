-- Row count and newest time of each layer.
SELECT 'raw' AS layer, count(*) AS row_count, max(ingested_at) AS latest FROM market_ticks_raw
UNION ALL SELECT 'staging', count(*), max(event_ts) FROM prices
UNION ALL SELECT 'analytics', count(*), max(detected_at) FROM opportunities
