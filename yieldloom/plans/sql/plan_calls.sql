-- uses: pending_work
SELECT DISTINCT protocol, block, coalesce(call[1], '') AS contract, call[2] AS method,
       coalesce(call[3], '') AS args
FROM (
    SELECT protocol, block, unnest(CASE protocol
        WHEN 'aave' THEN [[contract, 'getReserveData', underlying],
                          [a_token, 'totalSupply'], [v_token, 'totalSupply']]
        WHEN 'compound' THEN [[contract, 'getPrice', price_feed]] || [[contract, m] FOR m IN [
            'getUtilization', 'totalBorrow', 'totalSupply', 'trackingIndexScale', 'borrowKink',
            'baseIndexScale', 'baseTrackingBorrowSpeed', 'baseTrackingSupplySpeed']]
        WHEN 'dolomite' THEN [[contract, 'getEarningsRate']] || [[contract, m, market] FOR m IN [
            'getMarketWithInfo', 'getMarketTotalPar', 'getMarketCachedIndex']]
        WHEN 'fluid' THEN [[contract, 'getFTokensEntireData'],
                           [vault_contract, 'getVaultsEntireData']]
        WHEN 'silo' THEN [[contract, m, concat(market, ',', underlying)] FOR m IN [
            'borrowAPY', 'depositAPY',
            'totalBorrowAmountWithInterest', 'totalDepositsWithInterest']]
        END) AS call
    FROM pending_work)
