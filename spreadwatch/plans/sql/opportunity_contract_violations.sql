-- Every rule an opportunity row breaks; spreads checked on HUGEINTs scaled by 10^12.
WITH s AS (
  SELECT *, CAST(replace(CAST(price_a AS VARCHAR), '.', '') AS HUGEINT) AS ia,
            CAST(replace(CAST(price_b AS VARCHAR), '.', '') AS HUGEINT) AS ib,
            abs(epoch_us(event_ts_a) // 1000000 - epoch_us(event_ts_b) // 1000000) AS secs
  FROM opportunities
), e AS (
  SELECT *, least(ia, ib) AS low, abs(ia - ib) AS gap,
         CASE WHEN least(ia, ib) > 0 AND abs(ia - ib) < 100 * least(ia, ib)
              THEN CAST(CAST((2 * abs(ia - ib) * 100000000 + least(ia, ib)) // (2 * least(ia, ib)) AS DECIMAL(18,0))
                        * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END AS expected_pct,
         count(*) OVER (PARTITION BY base_symbol, exchange_a, exchange_b, event_ts_a, event_ts_b) AS key_rows
  FROM s
)
SELECT id, rule FROM (
  SELECT id, 'base_too_long' AS rule FROM e WHERE length(base_symbol) > 10
  UNION ALL SELECT id, 'bad_exchanges' FROM e WHERE exchange_a IS DISTINCT FROM 'binance' OR exchange_b IS DISTINCT FROM 'coinbase'
  UNION ALL SELECT id, 'bad_spread_abs' FROM e WHERE spread_abs IS DISTINCT FROM abs(price_a - price_b)
  UNION ALL SELECT id, 'bad_spread_pct' FROM e WHERE expected_pct IS NULL OR spread_pct IS DISTINCT FROM expected_pct
  UNION ALL SELECT id, 'bad_ts_diff' FROM e WHERE ts_diff_seconds IS NULL OR ts_diff_seconds <> secs OR ts_diff_seconds > 60
  UNION ALL SELECT id, 'below_threshold' FROM e WHERE NOT coalesce(10000 * gap >= 5 * low, false)
  UNION ALL SELECT id, 'repeated_key' FROM e WHERE key_rows > 1
  UNION ALL SELECT id, 'no_detected_at' FROM e WHERE detected_at IS NULL
)
