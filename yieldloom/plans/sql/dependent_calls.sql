-- uses: plan_calls, node_outcomes
SELECT protocol, block, contract, unnest(['getSupplyRate', 'getBorrowRate']) AS method,
       amount::VARCHAR AS args
FROM plan_calls p JOIN node_outcomes USING (protocol, block, contract, method, args)
WHERE protocol = 'compound' AND p.method = 'getUtilization' AND amount IS NOT NULL
