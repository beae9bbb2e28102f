-- Hourly replies, failures and rate limits per source and product.
SELECT source, product_id, date_trunc('hour', fetched_at) AS hour, count(*) AS replies,
       count(*) FILTER (WHERE status >= 400) AS failed, count(*) FILTER (WHERE status = 429) AS rate_limited,
       CAST(count(*) FILTER (WHERE status >= 400) AS DOUBLE) / count(*) AS failed_share
FROM api_responses GROUP BY 1, 2, 3
