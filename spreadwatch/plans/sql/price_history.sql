-- Close prices of the six hours up to the latest event time, by base asset.
SELECT CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
            WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS symbol,
       exchange, event_ts, close_price
FROM prices WHERE event_ts >= (SELECT max(event_ts) FROM prices) - INTERVAL 6 HOUR
