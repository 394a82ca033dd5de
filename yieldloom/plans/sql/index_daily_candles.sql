-- uses: hourly_series
WITH candles AS (
    SELECT hour::DATE AS day, protocol, coin, measure, count(*) AS hours,
           arg_min(level, hour) AS open, max(level) AS high, min(level) AS low,
           arg_max(level, hour) AS close
    FROM hourly_series
    UNPIVOT (level FOR measure IN (supply_index, borrow_index, net_supply_index, net_borrow_index))
    GROUP BY ALL)
SELECT * FROM candles
LEFT JOIN (SELECT day + 1 AS day, protocol, coin, measure, close AS previous_close FROM candles)
    USING (day, protocol, coin, measure)
