-- uses: latest_vaults
WITH RECURSIVE links AS (
    SELECT DISTINCT lower(debt_token) AS debt, lower(collateral_token) AS pledge
    FROM latest_vaults
    WHERE total_borrowed > 0 AND debt_token IS NOT NULL AND collateral_token IS NOT NULL),
walks AS (
    SELECT symbol AS coin, lower(addr) AS token, 0 AS depth, NULL::VARCHAR AS via FROM assets
    UNION
    SELECT coin, pledge, depth + 1, token FROM walks JOIN links ON debt = token
    WHERE depth < (SELECT count(DISTINCT pledge) FROM links))
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY coin, token ORDER BY depth, via) = 1 AND depth > 0
