-- uses: market_history
WITH sizeable AS (SELECT * FROM market_history WHERE total_supply_f >= 100000 AND coin != 'other')
SELECT hour, coin, count(*) OVER (PARTITION BY hour, coin) AS opportunities,
       l.net_supply_rate_f - b.net_borrow_rate_f AS best_spread,
       b.protocol AS borrow_protocol, b.market_id AS borrow_market,
       l.protocol AS lend_protocol, l.market_id AS lend_market
FROM sizeable b JOIN sizeable l USING (hour, coin)
WHERE b.protocol != l.protocol AND l.net_supply_rate_f > b.net_borrow_rate_f
QUALIFY row_number() OVER (
    PARTITION BY hour, coin
    ORDER BY best_spread DESC, borrow_protocol, borrow_market, lend_protocol, lend_market) = 1
