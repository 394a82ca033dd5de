WITH vault_closes AS (
    SELECT * FROM fluid_vault_raw JOIN hourly_blocks ON block = first_block
    QUALIFY row_number() OVER (PARTITION BY vault, hour::DATE ORDER BY hour DESC) = 1),
silo_closes AS (
    SELECT * FROM silo_raw JOIN hourly_blocks ON block = first_block
    QUALIFY row_number() OVER (PARTITION BY silo_address, hour::DATE ORDER BY hour DESC) = 1),
loans AS (
    SELECT hour::DATE AS day, 'fluid' AS protocol, symbol AS coin,
           lower(collateral_token) AS pledge, total_borrowed / pow(10, decimals) AS owed
    FROM vault_closes JOIN assets ON lower(addr) = lower(debt_token)
    UNION ALL
    SELECT hour::DATE, 'silo', 'USDC', asset_symbol, total_borrow_amount_with_interest / 1e6
    FROM silo_closes
    LEFT JOIN (SELECT DISTINCT * FROM markets WHERE protocol = 'silo') ON market = silo_address)
SELECT *, debt / sum(debt) OVER (PARTITION BY day, protocol, coin) AS debt_share
FROM (SELECT day, protocol, coin, coalesce(pledge, 'unknown') AS collateral, count(*) AS markets,
             sum(owed) AS debt
      FROM loans WHERE owed > 0 GROUP BY ALL)
