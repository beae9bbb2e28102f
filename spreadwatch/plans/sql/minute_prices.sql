-- The newest price of each exchange at every whole minute, if at most ten minutes old.
WITH based AS (
  SELECT exchange, symbol, close_price, epoch_us(event_ts) AS us, CAST(replace(CAST(close_price AS VARCHAR), '.', '') AS HUGEINT) AS scaled,
         CASE WHEN exchange = 'binance' THEN regexp_replace(symbol, 'USDT$', '') ELSE split_part(symbol, '-', 1) END AS base_symbol
  FROM prices WHERE exchange IN ('binance', 'coinbase')
), held AS (
  SELECT *, unnest(range((us + 59999999) // 60000000, (us + 600000000) // 60000000 + 1)) AS minute FROM based
), newest AS (
  SELECT * FROM held
  QUALIFY row_number() OVER (PARTITION BY base_symbol, exchange, minute ORDER BY us DESC, symbol, close_price) = 1
), wide AS (
  SELECT base_symbol, minute,
         max(close_price) FILTER (exchange = 'binance') AS a, max(close_price) FILTER (exchange = 'coinbase') AS b,
         max(scaled) FILTER (exchange = 'binance') AS sa, max(scaled) FILTER (exchange = 'coinbase') AS sb,
         max((minute * 60000000 - us) // 1000000) FILTER (exchange = 'binance') AS age_a,
         max((minute * 60000000 - us) // 1000000) FILTER (exchange = 'coinbase') AS age_b
  FROM newest GROUP BY ALL
)
SELECT base_symbol, CAST(make_timestamp(minute * 60000000) AS TIMESTAMP) AS minute, a AS binance_price, b AS coinbase_price,
       age_a AS binance_age, age_b AS coinbase_age,
       CASE WHEN least(sa, sb) > 0 AND sa IS NOT NULL AND sb IS NOT NULL AND abs(sa - sb) < 100 * least(sa, sb)
            THEN CAST(CAST((2 * abs(sa - sb) * 100000000 + least(sa, sb)) // (2 * least(sa, sb)) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END AS spread_pct
FROM wide
