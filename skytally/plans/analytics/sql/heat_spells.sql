-- uses: daily_temperatures
SELECT city, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS hot_days,
       max(max_temp_c) AS peak_temp_c, first(obs_date ORDER BY max_temp_c DESC, obs_date) AS peak_date
FROM (
    SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY city ORDER BY obs_date) AS INTEGER) AS spell
    FROM daily_temperatures
    WHERE max_temp_c >= 35
)
GROUP BY city, spell
HAVING hot_days >= 2
