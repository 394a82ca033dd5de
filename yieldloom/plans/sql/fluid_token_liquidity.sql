WITH lent AS (
    SELECT block, lower(underlying) AS token, count(*) AS tokens,
           sum(total_assets::DOUBLE) AS supplied
    FROM (SELECT DISTINCT * FROM fluid_ftoken_raw) GROUP BY ALL),
owed AS (
    SELECT block, lower(debt_token) AS token, count(*) AS owing,
           sum(total_borrowed::DOUBLE) AS debt,
           sum(total_borrowed::DOUBLE * borrow_rate) AS interest
    FROM (SELECT DISTINCT * FROM fluid_vault_raw) WHERE debt_token IS NOT NULL GROUP BY ALL)
SELECT block, token, coalesce(tokens, 0) AS lending_tokens, coalesce(owing, 0) AS vaults, supplied,
       if(owing IS NULL, 0, debt) AS borrowed,
       if(owing IS NULL, 0, interest / nullif(debt, 0) / 1e4) AS borrow_rate_f,
       borrowed / nullif(supplied, 0) AS utilization
FROM lent FULL JOIN owed USING (block, token)
