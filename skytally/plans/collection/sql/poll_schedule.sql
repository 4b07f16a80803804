WITH limits AS (
    SELECT epoch_us(TIMESTAMP '2025-04-05 16:00:00') AS clock, epoch_us(TIMESTAMP '2025-04-06 00:00:00') AS until
), last_cycles AS (
    SELECT run_id, epoch_us(started_at) AS started,
           greatest(started, (SELECT max(epoch_us(ingest_ts)) FROM provider_polls AS polls
                              WHERE polls.cycle_id = cycles.cycle_id AND epoch_us(ingest_ts) <= clock)) AS ended
    FROM poll_cycles AS cycles, limits
    WHERE started <= clock
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at DESC, cycle_id DESC) = 1
), planned AS (
    SELECT run_id, coalesce(interval_sec, 300) AS seconds,
           range(greatest(clock, ended + 1000000 * greatest(seconds - (ended - started) // 1000000, 1)),
                 until, 1000000::BIGINT * greatest(seconds, 1)) AS starts
    FROM collector_runs LEFT JOIN last_cycles USING (run_id), limits
)
SELECT run_id, generate_subscripts(starts, 1)::INTEGER AS cycle_no, make_timestamp(unnest(starts)) AS due_at,
       seconds AS interval_sec
FROM planned
