-- uses: protocol_rates
SELECT protocol, market_id, hour, block_number, market_name, coalesce(symbol, 'other') AS coin,
       COLUMNS('_f$'), total_borrow_f / nullif(total_supply_f, 0) AS utilization
FROM protocol_rates LEFT JOIN assets ON lower(addr) = lower(debt_asset_address)
WHERE clean AND hour IS NOT NULL
