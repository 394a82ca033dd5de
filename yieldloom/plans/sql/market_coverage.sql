-- uses: live_markets, stored_snapshots
SELECT m.protocol, m.market, m.market_name, count(l.block) AS expected_blocks,
       count(s.block) AS stored_blocks, count(s.block) / nullif(count(l.block), 0) AS coverage,
       max(l.hour) FILTER (s.block IS NOT NULL) AS last_hour,
       date_diff('hour', last_hour, (SELECT max(hour) FROM hourly_blocks)) AS hours_behind
FROM (SELECT DISTINCT * FROM markets) m
LEFT JOIN live_markets l ON l.protocol = m.protocol AND l.market = m.market
LEFT JOIN stored_snapshots s
    ON s.protocol = l.protocol AND s.market = l.market AND s.block = l.block
WHERE m.protocol IN ('aave', 'compound', 'dolomite', 'silo')
GROUP BY m.protocol, m.market, m.market_name
