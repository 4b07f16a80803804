-- uses: hourly_temperatures
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY hour_start) AS step, count(*) OVER (PARTITION BY city) AS steps
    FROM hourly_temperatures
), states AS (
    SELECT city, 0::BIGINT AS step, temp_c AS level, [0::DOUBLE FOR slot IN range(24)] AS terms
    FROM series
    WHERE step = 1 AND steps >= 48
    UNION ALL
    SELECT city, step, level + 0.1 * miss, [terms[slot + 1] + if(slot = hour_of_day, 0.3 * miss, 0) FOR slot IN range(24)]
    FROM (
        SELECT series.city, series.step, level, terms, hour(hour_start) AS hour_of_day,
               temp_c - level - terms[hour_of_day + 1] AS miss
        FROM states JOIN series ON series.city = states.city AND series.step = states.step + 1
    )
)
SELECT city, horizon::INTEGER AS horizon, hour_start + to_hours(horizon) AS target_hour,
       level + terms[hour(target_hour) + 1] AS forecast_temp_c
FROM (SELECT *, unnest(range(1, 25)) AS horizon FROM states JOIN series USING (city, step) WHERE step = steps)
