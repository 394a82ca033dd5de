-- uses: index_terms
SELECT hour, count(*) AS markets,
       sum(total_supply_f) AS total_supply, sum(total_borrow_f) AS total_borrow,
       sum(supply_w * supply_rate_f) / sum(supply_w) AS supply_index,
       sum(borrow_w * borrow_rate_f) / sum(borrow_w) AS borrow_index,
       sum(net_supply_w * net_supply_rate_f) / sum(net_supply_w) AS net_supply_index,
       sum(net_borrow_w * net_borrow_rate_f) / sum(net_borrow_w) AS net_borrow_index
FROM index_terms GROUP BY hour
