-- Headline figures; the 24-hour window ends at the latest detection time.
SELECT (SELECT count(*) FROM market_ticks_raw) AS raw_total,
       (SELECT count(*) FROM prices) AS staging_total,
       (SELECT count(*) FROM opportunities) AS arb_total,
       (SELECT max(spread_pct) FROM opportunities) AS max_spread,
       (SELECT count(*) FROM opportunities
         WHERE detected_at >= (SELECT max(detected_at) FROM opportunities) - INTERVAL 24 HOUR) AS arb_24h
