-- uses: all_markets
SELECT view_name, coalesce(lower(debt_asset_address), 'unknown') AS debt_asset,
       count(*) AS row_count, count(*) - count(hour) AS rows_without_hour,
       count(DISTINCT block_number) AS blocks, max(hour) AS latest_hour,
       max(total_supply_f) AS max_supply
FROM (SELECT unnest([protocol || '_rates', 'all_markets']) AS view_name, * FROM all_markets)
GROUP BY ALL
