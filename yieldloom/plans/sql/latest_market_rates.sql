-- uses: market_history
SELECT a.* EXCLUDE (block_number, utilization),
       date_diff('hour', a.hour, (SELECT max(hour) FROM market_history)) AS age_hours,
       b.net_supply_rate_f AS net_supply_rate_day_ago
FROM (SELECT * FROM market_history
      QUALIFY hour = max(hour) OVER (PARTITION BY protocol, market_id)) a
ASOF LEFT JOIN market_history b
    ON a.protocol = b.protocol AND a.market_id = b.market_id AND a.hour - INTERVAL 24 HOUR >= b.hour
