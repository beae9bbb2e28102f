-- Latest ticker and candle price per base asset side by side, with their gap.
WITH based AS (
  SELECT *, CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
                 WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol
  FROM prices
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, base_symbol ORDER BY event_ts DESC, symbol, close_price) AS rn
    FROM based WHERE base_symbol IS NOT NULL) WHERE rn = 1
), wide AS (
  SELECT base_symbol, max(close_price) FILTER (WHERE exchange = 'binance') AS binance_price,
         max(close_price) FILTER (WHERE exchange = 'coinbase') AS coinbase_price
  FROM latest GROUP BY base_symbol
), scaled AS (
  SELECT *, CAST(replace(CAST(binance_price AS VARCHAR), '.', '') AS HUGEINT) AS ia,
            CAST(replace(CAST(coinbase_price AS VARCHAR), '.', '') AS HUGEINT) AS ib
  FROM wide
)
SELECT base_symbol, binance_price, coinbase_price,
       CASE WHEN least(ia, ib) > 0 AND abs(ia - ib) < 100 * least(ia, ib)
            THEN CAST(CAST((2 * abs(ia - ib) * 100000000 + least(ia, ib)) // (2 * least(ia, ib)) AS DECIMAL(18,0))
                      * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(10,6)) END AS spread_pct
FROM scaled
