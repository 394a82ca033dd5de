-- uses: hourly_series
SELECT a.coin, a.hour, window_days, count(*) AS hours,
       avg(b.supply_index) AS avg_supply_index, avg(b.borrow_index) AS avg_borrow_index
FROM (SELECT *, unnest([1, 7, 30]) AS window_days FROM hourly_series) a
JOIN hourly_series b USING (protocol, coin)
WHERE protocol = 'all' AND b.hour > a.hour - to_days(window_days) AND b.hour <= a.hour
GROUP BY ALL
