-- uses: good_payloads
WITH RECURSIVE nodes AS (
    SELECT DISTINCT response_id, source, ingest_ts, NULL::VARCHAR AS json_path, doc AS node FROM good_payloads
    UNION ALL
    SELECT response_id, source, ingest_ts,
           if(json_type(node) = 'ARRAY', json_path || '[]', concat_ws('.', json_path, name)), child
    FROM (
        SELECT *, unnest(json_keys(node)) AS name, unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
)
SELECT source, json_path,
       CASE coalesce(json_type(node), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT response_id) AS responses, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM nodes
WHERE json_path IS NOT NULL
GROUP BY ALL
