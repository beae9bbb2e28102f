-- Prices of the 30 minutes up to the latest event time.
SELECT exchange, symbol, close_price, event_ts FROM prices
WHERE event_ts >= (SELECT max(event_ts) FROM prices) - INTERVAL 30 MINUTE
