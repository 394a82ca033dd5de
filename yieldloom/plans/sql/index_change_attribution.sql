-- uses: market_history
WITH members AS (
    SELECT hour, protocol, market_id, supply_rate_f AS r,
           total_supply_f / sum(total_supply_f) OVER (PARTITION BY hour) AS w
    FROM market_history WHERE supply_rate_f IS NOT NULL AND total_supply_f > 0),
earlier AS (
    SELECT hour + INTERVAL 1 HOUR AS hour, protocol, market_id, r AS old_r, w AS old_w FROM members)
SELECT hour, protocol,
       coalesce(sum(old_w * (r - old_r)), 0) AS rate_effect,
       coalesce(sum((w - old_w) * r), 0) AS weight_effect,
       coalesce(sum(w * r) FILTER (old_w IS NULL), 0) AS entry_effect,
       coalesce(-sum(old_w * old_r) FILTER (w IS NULL), 0) AS exit_effect
FROM (SELECT * FROM members FULL JOIN earlier USING (hour, protocol, market_id))
WHERE hour IN (SELECT hour FROM members) AND hour IN (SELECT hour FROM earlier)
GROUP BY ALL
