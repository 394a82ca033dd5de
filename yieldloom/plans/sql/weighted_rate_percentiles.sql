-- uses: market_history
WITH debts AS (
    SELECT hour, unnest([coin, 'all']) AS coin, borrow_rate_f AS rate, total_borrow_f AS debt
    FROM market_history WHERE borrow_rate_f IS NOT NULL AND total_borrow_f > 0)
SELECT hour, coin, count(*) AS markets, sum(debt) AS total_borrow,
       min(rate) FILTER (held >= 0.01) AS p01, min(rate) FILTER (held >= 0.25) AS p25,
       min(rate) FILTER (held >= 0.50) AS p50, min(rate) FILTER (held >= 0.75) AS p75,
       min(rate) FILTER (held >= 0.99) AS p99
-- Shares are cut to 13 places, or five of ten equal debts could come to just under a half.
FROM (SELECT *, (sum(debt) OVER (PARTITION BY hour, coin ORDER BY rate)
                     / sum(debt) OVER (PARTITION BY hour, coin))::DECIMAL(14, 13) AS held
      FROM debts)
GROUP BY ALL
