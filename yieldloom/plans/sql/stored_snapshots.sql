SELECT 'aave' AS protocol, name AS market, block FROM aave_raw
UNION SELECT 'compound', market, block_number FROM compound_raw
UNION SELECT 'dolomite', asset_index::VARCHAR, block FROM dolomite_raw
UNION SELECT 'fluid', vault, block FROM fluid_vault_raw
UNION SELECT 'silo', silo_address, block FROM silo_raw
