-- uses: api_poll_ingest
WITH snapshots AS (
    SELECT lower(vault) AS lowered, hour, epoch(hour)::BIGINT AS taken, total_borrowed
    FROM fluid_vault_raw JOIN hourly_blocks ON block = first_block
    QUALIFY row_number() OVER (PARTITION BY lower(vault), hour ORDER BY vault) = 1)
SELECT poll_id, position, lower(address) AS vault, hour AS snapshot_hour,
       if(total_borrow SIMILAR TO '[0-9]{1,38}', total_borrow, NULL)::DECIMAL(38, 0)
           AS api_borrowed,
       total_borrowed AS chain_borrowed,
       CASE WHEN hour IS NULL THEN 'no_snapshot'
            WHEN api_borrowed IS NULL OR chain_borrowed IS NULL THEN 'no_value'
            WHEN abs(api_borrowed::HUGEINT - chain_borrowed::HUGEINT)
                 <= chain_borrowed::HUGEINT // 100 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM api_poll_ingest
ASOF LEFT JOIN snapshots ON lower(address) = lowered AND ingest_timestamp >= taken
