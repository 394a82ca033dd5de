-- uses: pending_work, late_market_backfill
SELECT s.*
FROM pending_work w LEFT JOIN late_market_backfill s ON silo_address = market AND s.block = w.block
WHERE protocol = 'silo'
QUALIFY bool_and(silo_address IS NOT NULL) OVER (PARTITION BY w.block)
