-- uses: rate_breakdown
SELECT period_start::DATE AS day, coin, side,
       max(rate) FILTER (protocol = 'aave') AS aave,
       max(rate) FILTER (protocol = 'compound') AS compound,
       max(rate) FILTER (protocol = 'dolomite') AS dolomite,
       max(rate) FILTER (protocol = 'fluid') AS fluid,
       max(rate) FILTER (protocol = 'silo') AS silo,
       if(count(rate) >= 2, max(rate) - min(rate), NULL) AS spread
FROM (SELECT *, unnest(['supply', 'borrow']) AS side,
             unnest([net_supply_index, net_borrow_index]) AS rate
      FROM rate_breakdown WHERE period = 'day' AND protocol != 'all' AND coin != 'all')
GROUP BY ALL
