-- Rows loaded per load hour and source in the 24 hours up to the latest load.
SELECT date_trunc('hour', ingested_at) AS hour_bucket, source, count(*) AS records_ingested
FROM market_ticks_raw
WHERE ingested_at >= (SELECT max(ingested_at) FROM market_ticks_raw) - INTERVAL 24 HOUR
GROUP BY 1, 2 ORDER BY 1, 2
