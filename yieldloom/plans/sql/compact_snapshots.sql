-- uses: snapshot_rows
SELECT table_name, block::BIGINT // 10000000 AS block_bucket, count(*) AS rows_before,
       count(DISTINCT contents) AS rows_after, count(DISTINCT block) AS blocks,
       min(block::BIGINT) AS min_block, max(block::BIGINT) AS max_block
FROM snapshot_rows GROUP BY ALL
