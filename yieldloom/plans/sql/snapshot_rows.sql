-- The rows of all six snapshot tables, each with its values as a list of texts.
SELECT 'aave_raw' AS table_name, name AS market, block, list_value(*COLUMNS(*)) AS contents
FROM (SELECT COLUMNS(*)::VARCHAR FROM aave_raw)
UNION ALL SELECT 'compound_raw', market, block_number, list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM compound_raw)
UNION ALL SELECT 'dolomite_raw', asset_index, block, list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM dolomite_raw)
UNION ALL SELECT 'fluid_ftoken_raw', underlying, block, list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM fluid_ftoken_raw)
UNION ALL SELECT 'fluid_vault_raw', vault, block, list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM fluid_vault_raw)
UNION ALL SELECT 'silo_raw', silo_address, block, list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM silo_raw)
