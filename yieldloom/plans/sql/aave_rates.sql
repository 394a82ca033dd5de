-- uses: all_markets
SELECT * FROM all_markets WHERE protocol = 'aave'
