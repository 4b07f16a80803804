-- uses: daily_temperatures
SELECT obs_date, CASE grouping(country, province) WHEN 0 THEN 'province' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, province, count(*) AS city_count,
       avg(mean_temp_c) AS mean_temp_c, min(min_temp_c) AS min_temp_c, max(max_temp_c) AS max_temp_c
FROM daily_temperatures LEFT JOIN cities USING (city)
GROUP BY obs_date, ROLLUP (country, province)
