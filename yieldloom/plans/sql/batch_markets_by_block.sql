-- uses: pending_work
SELECT protocol, block, list(market ORDER BY market) AS addresses, count(*) AS market_count
FROM pending_work WHERE protocol IN ('compound', 'silo') GROUP BY ALL
