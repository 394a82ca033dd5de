WITH readings AS (
    UNPIVOT (SELECT DISTINCT 'compound' AS protocol, market AS market_id, block_number AS block,
                    base_tracking_supply_speed, base_tracking_borrow_speed, borrow_kink,
                    tracking_index_scale, base_index_scale
             FROM compound_raw)
    ON COLUMNS(* EXCLUDE (protocol, market_id, block)) INTO NAME parameter VALUE value),
series AS (
    SELECT *, lag(value) OVER (PARTITION BY protocol, market_id, parameter ORDER BY block) AS before
    FROM (FROM readings
          UNION
          SELECT 'dolomite', asset_index::VARCHAR, block, 'get_earnings_rate', get_earnings_rate
          FROM dolomite_raw WHERE get_earnings_rate IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (value IS DISTINCT FROM before)
              OVER (PARTITION BY protocol, market_id, parameter ORDER BY block) AS version
    FROM series)
SELECT protocol, market_id, parameter, min(block) AS from_block,
       lead(min(block)) OVER versions AS to_block, value,
       lag(value) OVER versions AS previous_value, count(*) AS snapshots
FROM numbered
GROUP BY protocol, market_id, parameter, version, value
WINDOW versions AS (PARTITION BY protocol, market_id, parameter ORDER BY version)
