WITH series AS (
    SELECT 'aave' AS protocol, name AS market_id, unnest(['supply', 'borrow']) AS side, block,
           unnest([liquidity_index, variable_borrow_index]) AS index_value
    FROM aave_raw
    UNION
    SELECT 'dolomite', asset_index::VARCHAR, unnest(['supply', 'borrow']), block,
           unnest([supply_index, borrow_index])
    FROM dolomite_raw),
falls AS (
    SELECT *, max(index_value) OVER (PARTITION BY protocol, market_id, side ORDER BY block)
                  AS earlier_peak
    FROM series QUALIFY index_value < earlier_peak)
SELECT * FROM falls
JOIN (SELECT protocol, market_id, side, index_value AS earlier_peak, min(block) AS peak_block
      FROM series GROUP BY ALL) USING (protocol, market_id, side, earlier_peak)
