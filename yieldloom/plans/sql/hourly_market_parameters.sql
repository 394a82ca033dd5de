-- uses: market_parameter_history
SELECT protocol, market_id, parameter, hour, first_block AS block, value, from_block
FROM market_parameter_history
JOIN hourly_blocks ON from_block <= first_block AND (to_block IS NULL OR first_block < to_block)
