-- Every node reached through objects from the elements of each well-formed poll.
WITH RECURSIVE arrays AS (
    SELECT DISTINCT poll_id, json_extract(if(json_valid(body), body, NULL), '$[*]') AS elements
    FROM api_polls WHERE http_status < 400),
nodes AS (
    SELECT poll_id, unnest(range(len(elements)))::INT AS position, []::VARCHAR[] AS path,
           unnest(elements) AS node
    FROM arrays
    UNION ALL
    SELECT poll_id, position, list_append(path, name), child
    FROM (SELECT *, unnest(json_keys(node)) AS name, unnest(json_extract(node, '$.*')) AS child
          FROM nodes WHERE json_type(node) = 'OBJECT'))
SELECT poll_id, position, path, array_to_string(path, '_') AS column_name,
       CASE coalesce(json_type(node), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           ELSE 'number' END AS json_type,
       node ->> '$' AS value
FROM nodes
