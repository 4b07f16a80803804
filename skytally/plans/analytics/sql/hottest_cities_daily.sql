-- uses: daily_temperatures
SELECT obs_date, city, max_temp_c, CAST(rank() OVER (PARTITION BY obs_date ORDER BY max_temp_c DESC) AS INTEGER) AS heat_rank
FROM daily_temperatures
QUALIFY heat_rank <= 10
