SELECT vault, block, total_borrowed, borrow_rate, debt_token, collateral_token,
       min(block) OVER (PARTITION BY vault) AS first_block
FROM fluid_vault_raw
QUALIFY row_number() OVER (PARTITION BY vault ORDER BY block DESC) = 1
