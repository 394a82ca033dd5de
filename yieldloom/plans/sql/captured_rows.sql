-- uses: aave_capture, compound_capture, dolomite_capture, fluid_token_capture, fluid_capture, silo_capture
SELECT table_name, block, count(*) AS rows_added
FROM (SELECT 'aave_raw' AS table_name, block FROM aave_capture
      UNION ALL SELECT 'compound_raw', block_number FROM compound_capture
      UNION ALL SELECT 'dolomite_raw', block FROM dolomite_capture
      UNION ALL SELECT 'fluid_ftoken_raw', block FROM fluid_token_capture
      UNION ALL SELECT 'fluid_vault_raw', block FROM fluid_capture
      UNION ALL SELECT 'silo_raw', block FROM silo_capture)
GROUP BY ALL
