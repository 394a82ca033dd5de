SELECT epoch(hour)::BIGINT AS timestamp, hour, min(block) AS first_block
FROM (SELECT unnest(generate_series(
                 coalesce((SELECT max(hour) FROM hourly_blocks) + INTERVAL 1 HOUR,
                          date_trunc('hour', min(ts))),
                 max(ts), INTERVAL 1 HOUR)) AS hour
      FROM block_headers)
JOIN block_headers ON ts >= hour
GROUP BY hour
