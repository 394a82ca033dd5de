-- uses: hourly_series
WITH series AS (
    SELECT coin, protocol, hour, borrow_index AS rate
    FROM hourly_series WHERE protocol != 'all' AND borrow_index IS NOT NULL)
SELECT a.coin, a.protocol AS leader, b.protocol AS follower,
       date_diff('hour', a.hour, b.hour)::INT AS lag_hours, count(*) AS pairs,
       if(max(a.rate) - min(a.rate) < 1e-12 OR max(b.rate) - min(b.rate) < 1e-12,
          NULL, corr(a.rate, b.rate)) AS correlation
FROM series a JOIN series b ON a.coin = b.coin AND a.protocol != b.protocol
    AND b.hour BETWEEN a.hour AND a.hour + INTERVAL 6 HOUR
GROUP BY ALL HAVING count(*) >= 24
