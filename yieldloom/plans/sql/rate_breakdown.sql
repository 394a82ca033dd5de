-- uses: index_terms
SELECT period, period_start, coalesce(protocol, 'all') AS protocol, coalesce(coin, 'all') AS coin,
       count(DISTINCT hour) AS hours, count(DISTINCT member) AS markets,
       sum(total_supply_f) / count(DISTINCT hour) AS avg_supply,
       sum(total_borrow_f) / count(DISTINCT hour) AS avg_borrow,
       sum(supply_w * supply_rate_f) / sum(supply_w) AS supply_index,
       sum(borrow_w * borrow_rate_f) / sum(borrow_w) AS borrow_index,
       sum(net_supply_w * net_supply_rate_f) / sum(net_supply_w) AS net_supply_index,
       sum(net_borrow_w * net_borrow_rate_f) / sum(net_borrow_w) AS net_borrow_index
FROM (SELECT *, date_trunc(period, hour)::TIMESTAMP AS period_start, [protocol, market_id] AS member
      FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS period FROM index_terms)) t
GROUP BY period, period_start, CUBE (t.protocol, t.coin)
