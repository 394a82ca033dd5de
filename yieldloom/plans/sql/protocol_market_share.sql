-- uses: rate_breakdown
WITH shares AS (
    SELECT period_start::DATE AS day, coin, protocol, avg_supply, avg_borrow,
           avg_supply / nullif(sum(avg_supply) OVER rivals, 0) AS supply_share,
           avg_borrow / nullif(sum(avg_borrow) OVER rivals, 0) AS borrow_share
    FROM rate_breakdown WHERE period = 'day' AND protocol != 'all'
    WINDOW rivals AS (PARTITION BY period_start, coin))
SELECT * FROM shares
LEFT JOIN (SELECT day + 7 AS day, coin, protocol, supply_share AS supply_share_week_ago FROM shares)
    USING (day, coin, protocol)
