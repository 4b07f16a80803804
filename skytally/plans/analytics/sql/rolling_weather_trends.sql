-- uses: hourly_temperatures
SELECT now.city, now.hour_start, now.temp_c, count(*) OVER last_day AS hours_24h,
       avg(now.temp_c) OVER last_day AS mean_24h, min(now.temp_c) OVER last_day AS min_24h,
       max(now.temp_c) OVER last_day AS max_24h,
       now.temp_c - recent.temp_c AS change_3h, now.temp_c - yesterday.temp_c AS change_24h
FROM hourly_temperatures AS now
LEFT JOIN hourly_temperatures AS recent ON recent.city = now.city AND recent.hour_start = now.hour_start - INTERVAL 3 HOUR
LEFT JOIN hourly_temperatures AS yesterday
    ON yesterday.city = now.city AND yesterday.hour_start = now.hour_start - INTERVAL 24 HOUR
WINDOW last_day AS (PARTITION BY now.city ORDER BY now.hour_start RANGE INTERVAL 23 HOUR PRECEDING)
