-- uses: pending_work, node_outcomes
WITH heard AS (
    SELECT market, w.block,
           max(document) FILTER (method = 'getMarketWithInfo') AS info,
           max(document) FILTER (method = 'getMarketCachedIndex') AS cached,
           max(document) FILTER (method = 'getMarketTotalPar') AS par,
           max(document) FILTER (method = 'getEarningsRate') AS earnings
    FROM pending_work w
    LEFT JOIN node_outcomes o ON o.protocol = w.protocol AND o.block = w.block
        AND o.contract = w.contract AND args = if(method = 'getEarningsRate', '', market)
    WHERE w.protocol = 'dolomite' GROUP BY ALL),
found AS (
    SELECT market, block,
           if(json_type(info, '$[0][0]') = 'VARCHAR', info ->> '$[0][0]', NULL) AS address,
           [if(x SIMILAR TO '\d{1,38}', x, NULL)::DECIMAL(38, 0) FOR x IN [
               json_extract(cached, 0), json_extract(cached, 1), json_extract(cached, 2),
               json_extract(par, 0), json_extract(par, 1), json_extract(info, '$[3][0]'),
               json_extract(earnings, 0)]::VARCHAR[]] AS parts
    FROM heard)
SELECT market::BIGINT AS asset_index, address AS asset_address, block, parts[1] AS borrow_index,
       parts[2] AS supply_index, try_cast(parts[3] AS BIGINT) AS last_update_index,
       parts[4] AS borrow_par, parts[5] AS supply_par, parts[6] AS borrow_rate_per_second,
       parts[7] AS get_earnings_rate
FROM found
QUALIFY bool_and(list_count(parts) = 7 AND address IS NOT NULL AND last_update_index IS NOT NULL)
    OVER (PARTITION BY block)
