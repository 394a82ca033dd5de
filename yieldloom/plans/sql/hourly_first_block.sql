SELECT hour, min(block) AS first_block,
       floor(epoch(arg_min(ts, block)) - epoch(hour))::BIGINT AS wait_seconds,
       count(DISTINCT block) FILTER (ts < hour + INTERVAL 1 HOUR) AS headers
FROM (SELECT unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS hour
      FROM block_headers)
JOIN block_headers ON ts >= hour
GROUP BY hour
