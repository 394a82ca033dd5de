WITH readings AS (
    SELECT DISTINCT silo_address, block,
           total_borrow_amount_with_interest::DOUBLE / total_deposits_with_interest AS used
    FROM silo_raw
    WHERE total_borrow_amount_with_interest IS NOT NULL AND total_deposits_with_interest > 0),
states AS (
    SELECT *,
           last_value(CASE WHEN used >= 0.95 THEN true WHEN used < 0.90 THEN false END IGNORE NULLS)
               OVER (PARTITION BY silo_address ORDER BY block) AS alerting,
           min(if(used < 0.90, block, NULL))
               OVER (PARTITION BY silo_address ORDER BY block DESC) AS closed_block
    FROM readings)
SELECT silo_address, min(block) AS opened_block, closed_block, count(*) AS snapshots,
       max(used) AS peak_utilization
FROM states WHERE alerting GROUP BY ALL
