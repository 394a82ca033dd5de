-- uses: dependent_calls
SELECT protocol, block, contract, method, args,
       CASE WHEN answer IS NOT NULL THEN 'answered'
            WHEN attempt IS NOT NULL THEN 'failed' ELSE 'absent' END AS status,
       coalesce(attempt, 0) AS attempts, answer AS result
FROM (FROM plan_calls UNION FROM dependent_calls)
LEFT JOIN node_outcomes USING (protocol, block, contract, method, args)
