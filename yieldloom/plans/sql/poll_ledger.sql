-- uses: poll_fields
WITH contents AS (
    SELECT poll_id, count(*) FILTER (len(path) = 0) AS elements,
           bool_or(len(path) = 0 AND json_type != 'object') AS stray,
           count(DISTINCT path) FILTER (json_type != 'object')
               > count(DISTINCT column_name) FILTER (json_type != 'object') AS clash,
           count(DISTINCT column_name) FILTER (json_type NOT IN ('object', 'null')) AS filled
    FROM poll_fields GROUP BY poll_id)
SELECT poll_id, ingest_timestamp,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN json_type(if(json_valid(body), body, NULL)) IS DISTINCT FROM 'ARRAY' OR stray
                THEN 'bad_body'
            WHEN clash THEN 'name_clash' ELSE 'stored' END AS outcome,
       if(outcome = 'stored', coalesce(elements, 0), 0) AS documents,
       if(outcome = 'stored', coalesce(filled, 0), 0) AS filled_columns
FROM (SELECT DISTINCT * FROM api_polls) LEFT JOIN contents USING (poll_id)
