-- uses: complete_blocks
SELECT protocol, block, coalesce(sum(rows_added), 0)::BIGINT AS rows_added,
       nullif(verdict, 'complete') AS withheld_reason, failed + absent AS unanswered_reads
FROM complete_blocks
LEFT JOIN (SELECT split_part(table_name, '_', 1) AS protocol, * FROM captured_rows)
    USING (protocol, block)
GROUP BY ALL
