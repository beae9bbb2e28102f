-- Raw rows without repeated loads: of equal envelopes of one file the lowest id stays.
SELECT id, source, fetched_at, payload, file_name, ingested_at, CAST(fetched_at AS DATE) AS day
FROM market_ticks_raw
QUALIFY file_name IS NULL OR row_number() OVER (PARTITION BY file_name, source, fetched_at, payload ORDER BY id) = 1
