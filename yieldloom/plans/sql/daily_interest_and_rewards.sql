-- uses: market_history
SELECT hour::DATE AS day, protocol, coin, count(*) AS market_hours,
       coalesce(sum(total_borrow_f * borrow_rate_f), 0) / 8760 AS interest_paid,
       coalesce(sum(total_supply_f * supply_rate_f), 0) / 8760 AS interest_earned,
       coalesce(sum(total_supply_f * (net_supply_rate_f - supply_rate_f)), 0) / 8760
           AS supply_rewards,
       coalesce(sum(total_borrow_f * (borrow_rate_f - net_borrow_rate_f)), 0) / 8760
           AS borrow_rewards
FROM market_history GROUP BY ALL
