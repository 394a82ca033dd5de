WITH tries AS (
    SELECT fetched_at::DATE AS day, protocol, method, attempt, block,
           NOT ok OR result IS NULL AS failed, lower(trim(error, ' ')) AS message
    FROM (SELECT DISTINCT * FROM call_results)),
commonest AS (
    SELECT day, protocol, method, message AS top_error
    FROM tries WHERE failed AND message IS NOT NULL
    GROUP BY day, protocol, method, message
    QUALIFY row_number() OVER (PARTITION BY day, protocol, method
                               ORDER BY count(*) DESC, message) = 1)
SELECT *
FROM (SELECT day, protocol, method, count(*) AS attempts, count(*) FILTER (failed) AS failures,
             failures / attempts AS failure_rate, count(*) FILTER (attempt > 1) AS retries,
             count(DISTINCT block) FILTER (failed) AS blocks_hit
      FROM tries GROUP BY day, protocol, method)
LEFT JOIN commonest USING (day, protocol, method)
