-- uses: hourly_rate_index
SELECT protocol, market_id, count(rate) AS hours, avg(rate) AS mean_rate,
       stddev_samp(rate) AS volatility,
       if(regr_count(rate, level) >= 24
              AND max(level) FILTER (rate IS NOT NULL)
                  - min(level) FILTER (rate IS NOT NULL) >= 1e-12,
          regr_slope(rate, level), NULL) AS beta,
       max(1 - supply / peak) FILTER (peak > 0) AS max_drawdown
FROM (SELECT protocol, market_id, borrow_rate_f AS rate, borrow_index AS level,
             total_supply_f AS supply,
             max(total_supply_f) OVER (PARTITION BY protocol, market_id ORDER BY hour) AS peak
      FROM market_history JOIN hourly_rate_index USING (hour))
GROUP BY ALL
