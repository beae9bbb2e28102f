-- Landing files whose envelopes were loaded more than once.
SELECT file_name, count(*) AS rows, count(DISTINCT (source, fetched_at, payload)) AS envelopes,
       count(DISTINCT ingested_at) AS loads, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM market_ticks_raw WHERE file_name IS NOT NULL
GROUP BY file_name HAVING count(*) > count(DISTINCT (source, fetched_at, payload))
