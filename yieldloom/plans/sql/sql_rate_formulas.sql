WITH gross AS (
    SELECT 'aave_raw' AS table_name, name AS market_id, block, NULL::VARCHAR AS label,
           total_variable_debt::DOUBLE / nullif(total_supply, 0) AS utilization,
           liquidity_rate / 1e27 AS supply_rate_f, variable_borrow_rate / 1e27 AS borrow_rate_f,
           0e0 AS supply_bonus, 0e0 AS borrow_bonus
    FROM (SELECT DISTINCT * FROM aave_raw)
    UNION ALL
    SELECT 'compound_raw', market, block_number, NULL,
           total_borrow::DOUBLE / nullif(total_supply, 0),
           get_supply_rate / 1e18 * 31536000, get_borrow_rate / 1e18 * 31536000,
           base_tracking_supply_speed * yearly / nullif(total_supply / 1e6, 0),
           base_tracking_borrow_speed * yearly / nullif(total_borrow / 1e6, 0)
    FROM (SELECT DISTINCT *, get_price / 1e23 * 86400 * 365.25 AS yearly FROM compound_raw)
    UNION ALL
    SELECT 'dolomite_raw', asset_index::VARCHAR, block, NULL,
           borrow_index::DOUBLE * borrow_par / nullif(supply_index::DOUBLE * supply_par, 0) AS lent,
           borrow_rate_per_second / 1e18 * 31536000 * lent * get_earnings_rate / 1e18,
           borrow_rate_per_second / 1e18 * 31536000, 0, 0
    FROM (SELECT DISTINCT * FROM dolomite_raw)
    UNION ALL
    SELECT 'fluid_ftoken_raw', underlying, block, symbol[2:], NULL, supply_rate / 1e4, NULL,
           rewards_rate / 1e14, 0
    FROM (SELECT DISTINCT * FROM fluid_ftoken_raw)
    UNION ALL
    SELECT 'fluid_vault_raw', vault, block, coalesce(symbol, 'other'), NULL, NULL,
           borrow_rate / 1e4, 0, 0
    FROM (SELECT DISTINCT * FROM fluid_vault_raw)
    LEFT JOIN assets ON debt_token = addr AND symbol IN ('USDC', 'USDT')
    UNION ALL
    SELECT 'silo_raw', silo_address, block, NULL,
           total_borrow_amount_with_interest::DOUBLE / nullif(total_deposits_with_interest, 0),
           deposit_apy / 1e18, borrow_apy / 1e18, 0, 0
    FROM (SELECT DISTINCT * FROM silo_raw))
SELECT * EXCLUDE (supply_bonus, borrow_bonus), supply_rate_f + supply_bonus AS net_supply_rate_f,
       borrow_rate_f - borrow_bonus AS net_borrow_rate_f
FROM gross
