-- uses: readings
WITH hours AS (
    SELECT city, hour_start, source, avg(valid_temp_c) AS temp_c,
           count(*) OVER (PARTITION BY city, hour_start) AS providers,
           avg(valid_temp_c) - avg(avg(valid_temp_c)) OVER (PARTITION BY city, hour_start) AS above_middle
    FROM readings
    WHERE valid_temp_c IS NOT NULL AND source IN ('weatherapi', 'openweathermap')
    GROUP BY city, hour_start, source
), leanings AS (
    SELECT city, source, avg(above_middle) AS leaning FROM hours WHERE providers = 2 GROUP BY ALL
)
SELECT city, hour_start, avg(temp_c - coalesce(leaning, 0)) AS temp_c, count(*)::INTEGER AS providers
FROM hours LEFT JOIN leanings USING (city, source)
GROUP BY city, hour_start
