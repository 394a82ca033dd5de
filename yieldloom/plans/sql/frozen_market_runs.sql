-- uses: market_history
WITH marked AS (
    SELECT *, [epoch(hour), total_supply_f, total_borrow_f, borrow_rate_f] IS DISTINCT FROM
              lag([epoch(hour) + 3600, total_supply_f, total_borrow_f, borrow_rate_f])
                  OVER (PARTITION BY protocol, market_id ORDER BY hour) AS opens
    FROM market_history
    WHERE total_borrow_f > 0 AND total_supply_f IS NOT NULL AND borrow_rate_f IS NOT NULL)
SELECT protocol, market_id, start_hour, max(hour) AS end_hour, count(*) AS hours, total_borrow_f
FROM (SELECT *, max(if(opens, hour, NULL)) OVER (PARTITION BY protocol, market_id ORDER BY hour)
                    AS start_hour
      FROM marked)
GROUP BY ALL HAVING count(*) >= 6
