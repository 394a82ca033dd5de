-- uses: fetch_calls
WITH heard AS (
    SELECT * FROM node_outcomes
    SEMI JOIN fetch_calls USING (protocol, block, contract, method, args))
SELECT market,
       max(amount) FILTER (method = 'totalBorrow') AS total_borrow,
       max(amount) FILTER (method = 'totalSupply') AS total_supply,
       max(amount) FILTER (method = 'trackingIndexScale') AS tracking_index_scale,
       max(amount) FILTER (method = 'borrowKink') AS borrow_kink,
       max(amount) FILTER (method = 'getUtilization') AS get_utilization,
       max(amount) FILTER (method = 'baseIndexScale') AS base_index_scale,
       max(amount) FILTER (method = 'baseTrackingBorrowSpeed') AS base_tracking_borrow_speed,
       max(amount) FILTER (method = 'baseTrackingSupplySpeed') AS base_tracking_supply_speed,
       max(amount) FILTER (method = 'getSupplyRate') AS get_supply_rate,
       max(amount) FILTER (method = 'getBorrowRate') AS get_borrow_rate,
       max(amount) FILTER (method = 'getPrice') AS get_price,
       w.block AS block_number
FROM pending_work w
LEFT JOIN heard h ON h.protocol = w.protocol AND h.block = w.block AND h.contract = w.contract
    AND (method != 'getPrice' OR args = coalesce(price_feed, ''))
WHERE w.protocol = 'compound'
GROUP BY market, w.block
QUALIFY bool_and(count(amount) = 11) OVER (PARTITION BY w.block)
