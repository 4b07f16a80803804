-- uses: hourly_temperatures
SELECT city, hour_start + to_hours(age) AS origin_hour, count(*) AS points, regr_slope(temp_c, -age) AS slope_per_hour,
       regr_intercept(temp_c, -age) + slope_per_hour AS forecast_1h,
       regr_intercept(temp_c, -age) + 3 * slope_per_hour AS forecast_3h
FROM (SELECT *, unnest(range(6)) AS age FROM hourly_temperatures)
GROUP BY city, origin_hour
HAVING points >= 3 AND min(age) = 0
