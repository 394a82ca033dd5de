-- uses: market_history
SELECT *,
       if(total_supply_f > 0 AND supply_rate_f IS NOT NULL, total_supply_f, NULL) AS supply_w,
       if(total_borrow_f > 0 AND borrow_rate_f IS NOT NULL, total_borrow_f, NULL) AS borrow_w,
       if(total_supply_f > 0 AND net_supply_rate_f IS NOT NULL, total_supply_f, NULL)
           AS net_supply_w,
       if(total_borrow_f > 0 AND net_borrow_rate_f IS NOT NULL, total_borrow_f, NULL)
           AS net_borrow_w
FROM market_history
