-- Prices at least one percent away from the previous observation of the symbol.
WITH ordered AS (
  SELECT exchange, symbol, event_ts, close_price,
         lag(close_price) OVER (PARTITION BY exchange, symbol ORDER BY event_ts, close_price) AS prev_close
  FROM prices
), scaled AS (
  SELECT *, CAST(replace(CAST(close_price AS VARCHAR), '.', '') AS HUGEINT) AS c,
            CAST(replace(CAST(prev_close AS VARCHAR), '.', '') AS HUGEINT) AS p
  FROM ordered WHERE prev_close IS NOT NULL
)
SELECT exchange, symbol, event_ts, prev_close, close_price,
       CASE WHEN abs(c - p) < 100 * p
            THEN CAST(CAST((2 * abs(c - p) * 100000000 + p) // (2 * p) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END AS jump_pct
FROM scaled WHERE p > 0 AND 100 * abs(c - p) >= p
