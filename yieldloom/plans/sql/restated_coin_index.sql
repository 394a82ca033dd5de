-- uses: market_history
WITH versions AS (
    SELECT false AS restated, hour, coin, total_supply_f AS supply, supply_rate_f AS rate
    FROM market_history
    UNION ALL
    SELECT true, hour, if(protocol = 'silo', 'USDC.e', coin),
           if(protocol = 'fluid', total_assets / pow(10, decimals), total_supply_f), supply_rate_f
    FROM market_history LEFT JOIN (SELECT DISTINCT * FROM fluid_ftoken_raw)
        ON underlying = market_id AND block = block_number),
daily AS (
    SELECT restated, hour::DATE AS day, coin, sum(supply) / count(DISTINCT hour) AS level,
           sum(supply * rate) FILTER (supply > 0)
               / sum(supply) FILTER (supply > 0 AND rate IS NOT NULL) AS mean
    FROM versions GROUP BY ALL)
SELECT day, coin,
       max(mean) FILTER (NOT restated) AS published_index,
       max(mean) FILTER (restated) AS restated_index,
       max(level) FILTER (NOT restated) AS published_supply,
       max(level) FILTER (restated) AS restated_supply
FROM daily GROUP BY ALL
