-- uses: fluid_elements
SELECT DISTINCT texts[1] AS vault, numbers[1] AS total_borrowed, numbers[2] AS borrow_rate,
       texts[2] AS debt_token, texts[3] AS collateral_token, block
FROM fluid_elements WHERE method = 'getVaultsEntireData'
