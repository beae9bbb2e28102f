-- Staging rules broken per price key, with the number of rows breaking each.
WITH r AS (
  SELECT symbol, exchange, event_ts,
         coalesce(length(symbol) > 20, false) AS symbol_too_long,
         NOT coalesce(exchange IN ('binance', 'coinbase'), false) AS unknown_exchange,
         coalesce(close_price <= 0, false) AS non_positive_close,
         coalesce(high_price < low_price, false) AS range_inverted,
         coalesce(close_price < low_price, false) OR coalesce(close_price > high_price, false) AS close_outside_range,
         inserted_at IS NULL AS inserted_missing,
         coalesce(inserted_at < fetched_at, false) AS inserted_before_fetch
  FROM prices
), k AS (
  SELECT symbol, exchange, event_ts, count(*) AS n,
         count(*) FILTER (WHERE symbol_too_long) AS symbol_too_long,
         count(*) FILTER (WHERE unknown_exchange) AS unknown_exchange,
         count(*) FILTER (WHERE non_positive_close) AS non_positive_close,
         count(*) FILTER (WHERE range_inverted) AS range_inverted,
         count(*) FILTER (WHERE close_outside_range) AS close_outside_range,
         count(*) FILTER (WHERE inserted_missing) AS inserted_missing,
         count(*) FILTER (WHERE inserted_before_fetch) AS inserted_before_fetch
  FROM r GROUP BY symbol, exchange, event_ts
)
SELECT symbol, exchange, event_ts, rule, rows FROM (
  UNPIVOT (SELECT *, CASE WHEN n > 1 THEN n ELSE 0 END AS repeated_key FROM k)
  ON symbol_too_long, unknown_exchange, non_positive_close, range_inverted, close_outside_range,
     inserted_missing, inserted_before_fetch, repeated_key
  INTO NAME rule VALUE rows)
WHERE rows > 0
