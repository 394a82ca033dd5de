-- uses: fluid_elements
SELECT *
FROM (SELECT DISTINCT texts[1] AS name, texts[2] AS symbol, numbers[1]::INT AS decimals,
             texts[3] AS underlying, numbers[2] AS total_assets, numbers[3] AS total_supply,
             numbers[4] AS rewards_rate, numbers[5] AS supply_rate, block
      FROM fluid_elements WHERE method = 'getFTokensEntireData')
ANTI JOIN fluid_ftoken_raw USING (underlying, block)
