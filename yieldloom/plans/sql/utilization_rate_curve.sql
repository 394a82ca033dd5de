-- uses: market_history
SELECT protocol, coin, least(floor(utilization * 20), 20)::INT AS bucket, count(*) AS market_hours,
       count(DISTINCT market_id) AS markets, avg(borrow_rate_f) AS mean_borrow_rate,
       min(borrow_rate_f) AS min_borrow_rate, max(borrow_rate_f) AS max_borrow_rate,
       avg(supply_rate_f) AS mean_supply_rate
FROM market_history WHERE borrow_rate_f IS NOT NULL AND utilization >= 0
GROUP BY ALL
