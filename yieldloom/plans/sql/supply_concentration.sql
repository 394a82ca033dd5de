-- uses: market_history
SELECT hour, coin, count(*) AS markets, sum(part * part) AS hhi, max(part) AS top_share,
       list_sum(max(part, 5)) AS top5_share
FROM (SELECT hour, coin, total_supply_f / sum(total_supply_f) OVER (PARTITION BY hour, coin) AS part
      FROM market_history WHERE total_supply_f > 0)
GROUP BY ALL
