-- uses: readings, city_zones
SELECT city, ((obs_time_utc AT TIME ZONE 'UTC') AT TIME ZONE coalesce(tz_name, 'Asia/Bangkok'))::DATE AS local_date,
       min(valid_temp_c) AS min_temp_c, max(valid_temp_c) AS max_temp_c, avg(valid_temp_c) AS mean_temp_c,
       first(obs_time_utc ORDER BY temp_c DESC, obs_time_utc) FILTER (valid_temp_c IS NOT NULL) AS max_temp_time,
       count(DISTINCT hour_start) AS hours_covered, count(DISTINCT hour_start) FILTER (rainy) AS rain_hours
FROM readings LEFT JOIN city_zones USING (city)
GROUP BY ALL
