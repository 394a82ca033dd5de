SELECT market, block_number, get_utilization / 1e18 AS utilization_f,
       get_utilization > borrow_kink AS above_kink,
       base_tracking_supply_speed::DOUBLE * 86400 * get_price / 1e23 AS supply_rewards_per_day,
       base_tracking_borrow_speed::DOUBLE * 86400 * get_price / 1e23 AS borrow_rewards_per_day,
       supply_rewards_per_day * 365.25 / nullif(total_supply / 1e6, 0) AS incentive_supply_rate_f,
       borrow_rewards_per_day * 365.25 / nullif(total_borrow / 1e6, 0) AS incentive_borrow_rate_f
FROM (SELECT DISTINCT * FROM compound_raw)
