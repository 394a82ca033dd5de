-- Every protocol's rows, once from the tables as they are and once ("clean") without repeats.
WITH
aave AS (SELECT false AS clean, * FROM aave_raw UNION ALL SELECT DISTINCT true, * FROM aave_raw),
compound AS (
    SELECT false AS clean, * FROM compound_raw UNION ALL SELECT DISTINCT true, * FROM compound_raw),
dolomite AS (
    SELECT false AS clean, * FROM dolomite_raw UNION ALL SELECT DISTINCT true, * FROM dolomite_raw),
tokens AS (
    SELECT false AS clean, * FROM fluid_ftoken_raw
    UNION ALL SELECT DISTINCT true, * FROM fluid_ftoken_raw),
vaults AS (
    SELECT false AS clean, * FROM fluid_vault_raw
    UNION ALL SELECT DISTINCT true, * FROM fluid_vault_raw),
silo AS (SELECT false AS clean, * FROM silo_raw UNION ALL SELECT DISTINCT true, * FROM silo_raw),
listed AS (SELECT false AS clean, * FROM markets UNION ALL SELECT DISTINCT true, * FROM markets),
debts AS (
    SELECT clean, block, symbol, count(*) AS vaults,
           sum(total_borrowed::DOUBLE ORDER BY vault) AS debt,
           sum(total_borrowed::DOUBLE * borrow_rate ORDER BY vault) AS interest
    FROM vaults JOIN assets ON debt_token = addr
    GROUP BY ALL),
gross AS (
    SELECT clean, 'aave' AS protocol, name AS market_id, block AS block_number,
           symbol AS market_name, underlying_asset AS debt_asset_address,
           total_supply / pow(10, decimals) AS total_supply_f,
           total_variable_debt / pow(10, decimals) AS total_borrow_f,
           liquidity_rate / 1e27 AS supply_rate_f, variable_borrow_rate / 1e27 AS borrow_rate_f,
           0e0 AS supply_bonus, 0e0 AS borrow_bonus, liquidity_index::DOUBLE AS unit_value
    FROM aave WHERE lower(symbol) IN ('usdc', 'usdt', 'dai', 'gho', 'usdc.e')
    UNION ALL
    SELECT clean, 'compound', market, block_number, market_name, underlying,
           total_supply / 1e6 AS lent, total_borrow / 1e6 AS owed,
           get_supply_rate / 1e18 * 31536000, get_borrow_rate / 1e18 * 31536000,
           base_tracking_supply_speed::DOUBLE * 86400 * get_price / nullif(lent, 0) * 365.25 / 1e23,
           base_tracking_borrow_speed::DOUBLE * 86400 * get_price / nullif(owed, 0) * 365.25 / 1e23,
           NULL
    FROM compound JOIN listed USING (clean, market) WHERE protocol = 'compound'
    UNION ALL
    SELECT clean, 'dolomite', asset_index::VARCHAR, block, symbol, asset_address,
           supply_index::DOUBLE * supply_par / 1e18 / pow(10, decimals) AS lent,
           borrow_index::DOUBLE * borrow_par / 1e18 / pow(10, decimals) AS owed,
           borrow_rate_per_second::DOUBLE * 31536000 / 1e18 * owed / nullif(lent, 0)
               * get_earnings_rate / 1e18,
           borrow_rate_per_second::DOUBLE * 31536000 / 1e18, 0, 0, supply_index::DOUBLE
    FROM dolomite JOIN assets ON lower(asset_address) = lower(addr)
    UNION ALL
    SELECT t.clean, 'fluid', underlying, t.block, t.symbol[2:], underlying,
           total_supply / pow(10, decimals), if(vaults IS NULL, 0, debt / 1e6), supply_rate / 1e4,
           if(vaults IS NULL, 0, interest / nullif(debt, 0) / 1e4), rewards_rate / 1e14, 0,
           total_assets::DOUBLE / nullif(total_supply, 0)
    FROM tokens t
    LEFT JOIN debts d ON (d.clean, d.block) = (t.clean, t.block) AND d.symbol = t.symbol[2:]
    WHERE t.symbol[2:] IN ('USDC', 'USDT')
    UNION ALL
    SELECT s.clean, 'silo', silo_address, block, market_name,
           (SELECT addr FROM assets WHERE symbol = 'USDC'),
           total_deposits_with_interest / 1e6, total_borrow_amount_with_interest / 1e6,
           deposit_apy / 1e18, borrow_apy / 1e18, 0, 0, NULL
    FROM silo s
    LEFT JOIN listed m ON m.clean = s.clean AND market = silo_address AND protocol = 'silo')
SELECT gross.*, hour,
       supply_rate_f + supply_bonus AS net_supply_rate_f,
       borrow_rate_f - borrow_bonus AS net_borrow_rate_f
FROM gross LEFT JOIN hourly_blocks ON first_block = block_number
