-- uses: pending_market_blocks, node_outcomes
SELECT market AS silo_address,
       max(amount) FILTER (method = 'borrowAPY') AS borrow_apy,
       max(amount) FILTER (method = 'depositAPY') AS deposit_apy,
       max(amount) FILTER (method = 'totalBorrowAmountWithInterest')
           AS total_borrow_amount_with_interest,
       max(amount) FILTER (method = 'totalDepositsWithInterest') AS total_deposits_with_interest,
       block
FROM (SELECT protocol, market, block, contract, concat(market, ',', underlying) AS args
      FROM pending_market_blocks JOIN markets USING (protocol, market) WHERE protocol = 'silo')
JOIN node_outcomes USING (protocol, block, contract, args)
GROUP BY market, block
HAVING list_count([borrow_apy, deposit_apy, total_borrow_amount_with_interest,
                   total_deposits_with_interest]) = 4
