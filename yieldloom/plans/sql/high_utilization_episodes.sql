-- uses: market_history
WITH marked AS (
    SELECT *, hour IS DISTINCT FROM lag(hour) OVER series + INTERVAL 1 HOUR AS opens
    FROM market_history WHERE utilization >= 0.95
    WINDOW series AS (PARTITION BY protocol, market_id ORDER BY hour))
SELECT protocol, market_id, start_hour, max(hour) AS end_hour, count(*) AS hours,
       max(utilization) AS peak_utilization, max(borrow_rate_f) AS peak_borrow_rate
FROM (SELECT *, max(if(opens, hour, NULL)) OVER (PARTITION BY protocol, market_id ORDER BY hour)
                    AS start_hour
      FROM marked)
GROUP BY ALL
