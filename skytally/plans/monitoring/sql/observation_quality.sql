-- uses: readings
SELECT source, obs_date, measure, count(*) FILTER (value BETWEEN low AND high) AS valid_count,
       count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (value NOT BETWEEN low AND high) AS invalid_count,
       min(value) FILTER (value BETWEEN low AND high) AS min_valid, max(value) FILTER (value BETWEEN low AND high) AS max_valid
FROM (
    SELECT source, obs_date,
           unnest(['temp_c', 'humidity', 'pressure_hpa', 'wind_speed_ms']) AS measure,
           unnest([temp_c, humidity, pressure_hpa, wind_speed_ms]) AS value,
           unnest([-90, 0, 850, 0]) AS low,
           unnest([60, 100, 1100, 120]) AS high
    FROM readings
)
GROUP BY ALL
