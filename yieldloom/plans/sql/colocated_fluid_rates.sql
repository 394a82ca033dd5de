-- uses: fluid_block_rates
SELECT * FROM fluid_block_rates
