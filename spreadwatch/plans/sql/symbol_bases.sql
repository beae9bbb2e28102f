-- Base asset and row count of every stored (exchange, symbol).
SELECT exchange, symbol,
       CASE WHEN exchange = 'binance' THEN CASE WHEN ends_with(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END
            WHEN exchange = 'coinbase' THEN split_part(symbol, '-', 1) END AS base_symbol,
       count(*) AS rows
FROM prices GROUP BY exchange, symbol
