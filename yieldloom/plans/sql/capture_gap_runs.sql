-- uses: market_history
WITH gaps AS (
    SELECT protocol, market_id,
           lag(hour) OVER (PARTITION BY protocol, market_id ORDER BY hour) + INTERVAL 1 HOUR
               AS gap_start,
           hour - INTERVAL 1 HOUR AS gap_end
    FROM market_history QUALIFY gap_start <= gap_end),
present AS (SELECT DISTINCT protocol, hour FROM market_history)
SELECT *, date_diff('hour', gap_start, gap_end) + 1 AS missing_hours,
       date_diff('hour', gap_start, gap_end) + 1
           - (SELECT count(*) FROM present p
              WHERE p.protocol = gaps.protocol AND p.hour BETWEEN gap_start AND gap_end)
           AS outage_hours
FROM gaps
