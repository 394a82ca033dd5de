-- uses: poll_ledger
SELECT poll_id, position, ingest_timestamp,
       max(whole) FILTER (column_name = 'id') AS vault_id,
       max(content) FILTER (column_name = 'address') AS address,
       max(content) FILTER (column_name = 'borrowToken_token0_symbol') AS debt_symbol,
       max(content) FILTER (column_name = 'totalBorrow') AS total_borrow,
       max(whole) FILTER (column_name = 'borrowRate_vault_rate') AS borrow_rate,
       max(whole) FILTER (column_name = 'limits_minimum') AS limits_minimum
FROM (SELECT *, if(json_type = 'string', value, NULL) AS content,
             if(json_type = 'number' AND value SIMILAR TO '-?\d+', try_cast(value AS BIGINT), NULL)
                 AS whole
      FROM poll_fields)
JOIN poll_ledger USING (poll_id)
WHERE outcome = 'stored'
GROUP BY ALL
