-- uses: lake_rows
SELECT source, arrival_date, count(*) AS readings, count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 3600) AS late,
       list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(lag))[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag
FROM (
    SELECT source, min(ingest_ts)::DATE AS arrival_date, (epoch_us(min(ingest_ts)) - epoch_us(obs_time_utc)) / 1e6 AS lag
    FROM lake_rows
    GROUP BY source, city, obs_time_utc
)
GROUP BY source, arrival_date
