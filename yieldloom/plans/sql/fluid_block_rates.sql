SELECT underlying, t.block, t.symbol[2:] AS market_name, count(vault) AS vaults,
       any_value(total_supply / pow(10, t.decimals)) AS total_supply_f,
       any_value(supply_rate / 1e4) AS supply_rate_f,
       if(vaults = 0, 0, sum(total_borrowed::DOUBLE) / 1e6) AS total_borrow_f,
       if(vaults = 0, 0, sum(total_borrowed::DOUBLE * borrow_rate)
                             / nullif(sum(total_borrowed::DOUBLE), 0) / 1e4) AS borrow_rate_f
FROM (SELECT DISTINCT * FROM fluid_ftoken_raw) t
LEFT JOIN assets a ON a.symbol = t.symbol[2:]
LEFT JOIN (SELECT DISTINCT * FROM fluid_vault_raw) v ON v.block = t.block AND debt_token = addr
WHERE t.symbol[2:] IN ('USDC', 'USDT')
GROUP BY underlying, t.block, market_name
