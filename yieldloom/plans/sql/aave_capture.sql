-- uses: pending_work, node_outcomes
WITH heard AS (SELECT * FROM node_outcomes WHERE protocol = 'aave'),
found AS (
    SELECT w.*, a.amount AS deposits, v.amount AS debt,
           [if(x SIMILAR TO '\d{1,38}', x, NULL)::DECIMAL(38, 0)
            FOR x IN json_extract(r.document, ['$[1]', '$[2]', '$[3]', '$[4]'])::VARCHAR[]] AS parts
    FROM pending_work w
    LEFT JOIN heard r ON (r.block, r.contract, r.method, r.args)
        = (w.block, w.contract, 'getReserveData', coalesce(underlying, ''))
    LEFT JOIN heard a ON (a.block, a.contract, a.method, a.args)
        = (w.block, coalesce(a_token, ''), 'totalSupply', '')
    LEFT JOIN heard v ON (v.block, v.contract, v.method, v.args)
        = (w.block, coalesce(v_token, ''), 'totalSupply', '')
    WHERE w.protocol = 'aave')
SELECT underlying AS underlying_asset, market AS name, market_name AS symbol, decimals,
       parts[1] AS liquidity_index, parts[3] AS variable_borrow_index, parts[2] AS liquidity_rate,
       parts[4] AS variable_borrow_rate, deposits AS total_supply, debt AS total_variable_debt,
       block
FROM found
QUALIFY bool_and(coalesce(list_count(parts), 0) + list_count([deposits, debt]) = 6)
    OVER (PARTITION BY block)
