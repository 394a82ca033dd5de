-- uses: market_history
SELECT protocol, market_id, hour, borrow_rate_f, median(borrow_rate_f) OVER recent AS baseline,
       count(borrow_rate_f) OVER recent AS history_hours, borrow_rate_f / baseline AS ratio
FROM market_history
WINDOW recent AS (PARTITION BY protocol, market_id ORDER BY hour
                  RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY history_hours >= 12 AND baseline > 0 AND borrow_rate_f > 3 * baseline
