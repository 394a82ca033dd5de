-- uses: captured_rows
WITH accepted AS (
    SELECT split_part(table_name, '_', 1) AS protocol, block, true AS sound FROM captured_rows
    UNION SELECT 'fluid', block, true FROM fluid_elements)
SELECT protocol, block, count(*) AS planned, count(*) FILTER (status = 'answered') AS answered,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'absent') AS absent,
       CASE WHEN answered < planned THEN 'unanswered'
            WHEN bool_or(sound) THEN 'complete' ELSE 'invalid' END AS verdict
FROM fetch_calls LEFT JOIN accepted USING (protocol, block)
GROUP BY protocol, block
