-- uses: fetch_calls
-- The elements of the bulk results at blocks where all are sound, and one blank row per result.
WITH results AS (
    SELECT block, method, if(json_valid(result), result, NULL) AS document
    FROM fetch_calls WHERE protocol = 'fluid'),
elements AS (
    SELECT block, method, method = 'getVaultsEntireData' AS is_vault,
           unnest(json_extract(document, '$[*]')) AS element
    FROM results),
picked AS (
    SELECT block, method,
           [if(json_type(x) = 'VARCHAR', x ->> '$', NULL) FOR x IN if(is_vault,
               json_extract(element, ['$[0]', '$[3][9][0]', '$[3][8][0]']),
               json_extract(element, ['$[3]', '$[4]', '$[6]']))] AS texts,
           [if(x SIMILAR TO '\d{1,38}', x, NULL)::DECIMAL(38, 0) FOR x IN if(is_vault,
               json_extract(element, ['$[6][1]', '$[5][9]']),
               json_extract(element, ['$[5]', '$[7]', '$[8]', '$[11]', '$[12]']))::VARCHAR[]]
               AS numbers,
           coalesce(list_count(texts) = 3 AND list_count(numbers) = if(is_vault, 2, 5)
                    AND (is_vault OR numbers[1] <= 2147483647), false) AS sound
    FROM elements
    UNION ALL
    SELECT block, NULL, NULL, NULL, coalesce(json_type(document) = 'ARRAY', false) FROM results)
SELECT * FROM picked QUALIFY bool_and(sound) OVER (PARTITION BY block)
