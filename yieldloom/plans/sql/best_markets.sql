-- uses: market_history
SELECT hour, coin, side,
       row_number() OVER (PARTITION BY hour, coin, side
                          ORDER BY if(side = 'supply', -net_rate, net_rate), protocol, market_id
                         )::INT AS place,
       protocol, market_id, net_rate, total_supply_f
FROM (SELECT *, unnest(['supply', 'borrow']) AS side,
             unnest([net_supply_rate_f, net_borrow_rate_f]) AS net_rate
      FROM market_history WHERE total_supply_f >= 100000)
WHERE net_rate IS NOT NULL QUALIFY place <= 3
