-- Poll-to-load delay per source and fetch hour.
WITH l AS (
  SELECT source, date_trunc('hour', fetched_at) AS hour,
         CAST(trunc((epoch_us(ingested_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS lat
  FROM market_ticks_raw WHERE ingested_at IS NOT NULL
)
SELECT source, hour, count(*) AS rows, max(lat) AS max_latency_s, count(*) FILTER (WHERE lat > 600) AS late_rows,
       count(*) FILTER (WHERE lat < 0) AS negative_rows
FROM l GROUP BY 1, 2
