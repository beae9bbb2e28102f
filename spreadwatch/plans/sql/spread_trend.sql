-- Spread of every detection in the 24 hours up to the latest detection.
SELECT base_symbol AS symbol, detected_at, spread_pct FROM opportunities
WHERE detected_at >= (SELECT max(detected_at) FROM opportunities) - INTERVAL 24 HOUR
