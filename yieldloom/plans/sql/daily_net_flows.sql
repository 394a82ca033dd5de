-- uses: market_history
WITH closes AS (
    SELECT protocol, market_id, coin, hour::DATE AS day, total_supply_f AS supply
    FROM market_history WHERE total_supply_f IS NOT NULL
    QUALIFY hour = max(hour) OVER (PARTITION BY protocol, market_id, hour::DATE))
SELECT a.day, protocol, a.coin, count(*) AS markets,
       sum(greatest(a.supply - b.supply, 0)) AS inflow,
       sum(greatest(b.supply - a.supply, 0)) AS outflow, inflow - outflow AS net_flow
FROM closes a JOIN closes b USING (protocol, market_id)
WHERE a.day = b.day + 1
GROUP BY a.day, protocol, a.coin
