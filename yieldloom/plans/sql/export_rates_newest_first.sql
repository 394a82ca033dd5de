-- uses: all_markets
SELECT rank() OVER (ORDER BY hour DESC, market_name) AS sort_rank, *
FROM (SELECT * REPLACE (coalesce(hour, TIMESTAMP '1970-01-01') AS hour,
                        coalesce(market_name, '') AS market_name)
      FROM all_markets)
