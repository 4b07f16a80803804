SELECT source, city, first(response_id ORDER BY position) AS first_response_id, min(ingest_ts) AS started_at,
       max(ingest_ts) AS last_failed_at, count(*) AS failures, last(next_call ORDER BY position) AS recovered_at
FROM (
    SELECT *, row_number() OVER calls AS position, lead(ingest_ts) OVER calls AS next_call,
           count(*) FILTER (status = 200) OVER calls AS successes_so_far
    FROM (SELECT DISTINCT source, city, response_id, ingest_ts AT TIME ZONE 'UTC' AS ingest_ts, status FROM api_responses)
    WINDOW calls AS (PARTITION BY source, city ORDER BY ingest_ts, response_id)
)
WHERE status IS DISTINCT FROM 200
GROUP BY source, city, successes_so_far
HAVING failures >= 3
