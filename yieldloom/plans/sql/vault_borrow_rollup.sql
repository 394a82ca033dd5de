SELECT block, debt_token, symbol AS debt_token_name, count(*) AS vault_rows,
       sum(total_borrowed::DOUBLE) / 1e6 AS total_debt_f,
       sum(total_borrowed::DOUBLE * borrow_rate) / nullif(sum(total_borrowed::DOUBLE), 0) / 1e4
           AS rate
FROM fluid_vault_raw JOIN assets ON addr = debt_token AND symbol IN ('USDC', 'USDT')
GROUP BY ALL
