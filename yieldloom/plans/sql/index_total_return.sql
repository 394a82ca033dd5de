-- uses: hourly_series
SELECT coin, hour,
       product(1 + coalesce(earned * elapsed / 8760, 0)) OVER so_far AS deposit_value,
       product(1 + coalesce(paid * elapsed / 8760, 0)) OVER so_far AS debt_value
FROM (SELECT coin, hour, date_diff('hour', lag(hour) OVER series, hour) AS elapsed,
             lag(net_supply_index) OVER series AS earned, lag(net_borrow_index) OVER series AS paid
      FROM hourly_series WHERE protocol = 'all'
      WINDOW series AS (PARTITION BY coin ORDER BY hour))
WINDOW so_far AS (PARTITION BY coin ORDER BY hour)
