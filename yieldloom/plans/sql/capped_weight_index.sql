-- uses: market_history
WITH RECURSIVE members AS (
    SELECT hour, total_supply_f AS supply, supply_rate_f AS rate,
           3 / count(*) OVER (PARTITION BY hour) AS cap
    FROM market_history WHERE supply_rate_f IS NOT NULL AND total_supply_f > 0),
steps AS (
    SELECT 0 AS step, *, false AS fixed, supply / sum(supply) OVER (PARTITION BY hour) AS weight
    FROM members
    UNION ALL
    SELECT step + 1, hour, supply, rate, cap, fixes,
           if(fixes, cap, supply * (1 - sum(if(fixes, cap, 0)) OVER same_hour)
                              / sum(if(fixes, 0, supply)) OVER same_hour)
    FROM (SELECT *, fixed OR weight > cap AS fixes FROM steps
          QUALIFY bool_or(weight > cap) OVER (PARTITION BY hour))
    WINDOW same_hour AS (PARTITION BY hour))
SELECT hour, count(*) AS markets, count(*) FILTER (fixed) AS capped_markets,
       sum(weight * rate) AS capped_index, sum(supply * rate) / sum(supply) AS uncapped_index
FROM (SELECT * FROM steps QUALIFY step = max(step) OVER (PARTITION BY hour))
GROUP BY hour
