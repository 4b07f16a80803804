-- uses: lake_rows
SELECT source, city, count(DISTINCT seq) AS polls, count(DISTINCT obs_time_utc) AS readings,
       1 - readings / polls AS repeat_share,
       (epoch_us(max(arrival)) - epoch_us(min(arrival))) / 6e7 / nullif(readings - 1, 0) AS minutes_per_reading
FROM (SELECT *, min(ingest_ts) OVER (PARTITION BY source, city, obs_time_utc) AS arrival FROM lake_rows)
WHERE city IS NOT NULL
GROUP BY source, city
