-- uses: hourly_temperatures
SELECT city, horizon, method, count(*) AS cases, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM (
    SELECT now.city, horizon, unnest(['persistence', 'yesterday', 'yesterday_shifted']) AS method,
           unnest([now.temp_c, past_target.temp_c, past_target.temp_c + now.temp_c - past.temp_c]) - target.temp_c AS miss
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS horizon FROM hourly_temperatures) AS now
    JOIN hourly_temperatures AS target ON target.city = now.city AND target.hour_start = now.hour_start + to_hours(horizon)
    JOIN hourly_temperatures AS past ON past.city = now.city AND past.hour_start = now.hour_start - to_hours(24)
    JOIN hourly_temperatures AS past_target
        ON past_target.city = now.city AND past_target.hour_start = now.hour_start + to_hours(horizon - 24)
)
GROUP BY ALL
