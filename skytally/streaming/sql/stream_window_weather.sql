-- uses: timely_messages
SELECT city, window_start, count(*) AS messages, avg(valid_temperature) AS mean_temperature,
       min(valid_temperature) AS min_temperature, max(valid_temperature) AS max_temperature,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timely_messages
)
GROUP BY ALL
