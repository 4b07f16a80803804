-- uses: lake_rows
SELECT source, city, hours_ahead, count(*) AS offset_readings,
       (sum(count(*)) OVER (PARTITION BY source, city))::BIGINT AS readings
FROM (
    SELECT source, city, ceil((epoch_us(obs_time_utc) - epoch_us(min(ingest_ts))) / 3.6e9)::BIGINT AS hours_ahead
    FROM lake_rows
    WHERE city IS NOT NULL
    GROUP BY source, city, obs_time_utc
)
GROUP BY source, city, hours_ahead
QUALIFY hours_ahead <> 0 AND readings >= 12 AND offset_readings > readings / 2
