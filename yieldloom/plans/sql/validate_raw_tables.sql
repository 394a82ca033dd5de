-- uses: snapshot_rows
SELECT table_name, rule, rows_checked, rows_failed
FROM (SELECT table_name, count(block) AS rows_checked,
             count(block) FILTER (list_count(contents) < len(contents)) AS null_value,
             count(block) - count(DISTINCT contents) AS repeat,
             count(block) FILTER (
                 NOT EXISTS (FROM hourly_blocks WHERE first_block = block::BIGINT)) AS off_timeline,
             if(table_name LIKE 'fluid%', NULL, count(block) FILTER (NOT EXISTS (
                 FROM markets m WHERE m.market = r.market AND protocol || '_raw' = table_name)))
                 AS unknown_market
      FROM (SELECT unnest(['aave_raw', 'compound_raw', 'dolomite_raw', 'fluid_ftoken_raw',
                           'fluid_vault_raw', 'silo_raw']) AS table_name)
      LEFT JOIN snapshot_rows r USING (table_name)
      GROUP BY table_name)
UNPIVOT (rows_failed FOR rule IN (null_value, repeat, off_timeline, unknown_market))
