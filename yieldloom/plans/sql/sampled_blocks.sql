SELECT protocol, first_block AS block, max(hour) AS hour
FROM (SELECT *, unnest(['aave', 'compound', 'dolomite', 'fluid', 'silo']) AS protocol
      FROM hourly_blocks)
WHERE first_block IS NOT NULL
  AND CASE protocol WHEN 'aave' THEN true
                    WHEN 'fluid' THEN hour > TIMESTAMP '2025-01-01'
                    ELSE hour >= TIMESTAMP '2024-01-01' END
GROUP BY protocol, first_block
