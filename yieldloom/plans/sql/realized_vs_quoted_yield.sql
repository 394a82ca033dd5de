-- uses: protocol_rates
SELECT protocol, market_id, date_trunc('week', hour)::DATE AS week_start,
       date_diff('hour', min(hour), max(hour)) AS span_hours,
       (arg_max(unit_value, hour) / arg_min(unit_value, hour) - 1) * 8760 / span_hours
           AS realized_rate,
       avg(supply_rate_f) AS quoted_rate
FROM protocol_rates WHERE clean AND hour IS NOT NULL AND unit_value > 0
GROUP BY protocol, market_id, week_start HAVING span_hours >= 24
