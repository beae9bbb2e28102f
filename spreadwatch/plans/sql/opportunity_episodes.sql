-- Runs of an asset's opportunities with at most 300 seconds between consecutive times.
WITH t AS (
  SELECT base_symbol, event_ts_a,
         CASE WHEN lag(event_ts_a) OVER w IS NULL OR event_ts_a - lag(event_ts_a) OVER w > INTERVAL 300 SECOND THEN 1 ELSE 0 END AS starts
  FROM (SELECT DISTINCT base_symbol, event_ts_a FROM opportunities)
  WINDOW w AS (PARTITION BY base_symbol ORDER BY event_ts_a)
), labelled AS (
  SELECT base_symbol, event_ts_a, sum(starts) OVER (PARTITION BY base_symbol ORDER BY event_ts_a) AS episode FROM t
)
SELECT o.base_symbol, min(o.event_ts_a) AS episode_start, max(o.event_ts_a) AS episode_end, count(*) AS rows,
       max(o.spread_pct) AS max_spread_pct
FROM opportunities o JOIN labelled l ON o.base_symbol = l.base_symbol AND o.event_ts_a = l.event_ts_a
GROUP BY o.base_symbol, l.episode
