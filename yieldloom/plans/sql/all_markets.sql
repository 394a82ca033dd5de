-- uses: protocol_rates
SELECT protocol, hour, block_number, market_name, debt_asset_address, COLUMNS('_f$')
FROM protocol_rates WHERE NOT clean
