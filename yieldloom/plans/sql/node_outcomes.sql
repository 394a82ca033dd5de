-- The deciding attempt of every logged read, and its result where that is JSON or one integer.
SELECT protocol, block, contract, method, joined AS args, attempt,
       if(good, result, NULL) AS answer,
       if(json_valid(answer), answer, NULL) AS document,
       nullif(regexp_extract(answer, '^\s*(0|[1-9]\d{0,37})\s*$', 1), '')::DECIMAL(38, 0) AS amount
FROM (SELECT *, ok AND result IS NOT NULL AS good,
             coalesce(array_to_string([coalesce(a, '') FOR a IN args], ','), '') AS joined
      FROM call_results WHERE attempt BETWEEN 1 AND 4)
QUALIFY row_number() OVER (PARTITION BY protocol, block, contract, method, joined
                           ORDER BY good DESC, if(good, attempt, -attempt), call_id) = 1
