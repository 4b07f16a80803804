-- uses: readings
WITH states AS (
    SELECT source, city, hour_start, arg_max(tidy_condition, obs_time_utc) AS condition
    FROM readings
    WHERE tidy_condition IS NOT NULL
    GROUP BY ALL
)
SELECT source, earlier.condition AS from_condition, later.condition AS to_condition, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY source, earlier.condition) AS probability
FROM states AS earlier JOIN states AS later USING (source, city)
WHERE later.hour_start = earlier.hour_start + INTERVAL 1 HOUR
GROUP BY source, earlier.condition, later.condition
