-- uses: request_table
WITH due AS (
    SELECT cycle_id, source, city, count(*) AS due FROM poll_cycles JOIN request_table USING (run_id) GROUP BY ALL
), landed AS (
    SELECT cycle_id, source, city, count(DISTINCT seq) AS landed FROM provider_polls GROUP BY ALL
), totals AS (
    SELECT cycle_id, sum(due) AS expected, sum(landed) AS landed, sum(greatest(due - coalesce(landed, 0), 0)) AS missing
    FROM due FULL JOIN landed USING (cycle_id, source, city)
    GROUP BY ALL
)
SELECT cycle_id, run_id, coalesce(expected, 0)::BIGINT AS expected, coalesce(landed, 0)::BIGINT AS landed,
       coalesce(missing, 0)::BIGINT AS missing,
       (epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY run_id ORDER BY started_at, cycle_id))) // 1000000
           - coalesce(interval_sec, 300) AS delay_seconds
FROM poll_cycles JOIN collector_runs USING (run_id) LEFT JOIN totals USING (cycle_id)
