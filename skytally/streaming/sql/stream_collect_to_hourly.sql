-- uses: project_messages
SELECT city, date_trunc('hour', "timestamp"::TIMESTAMP) AS hour_start, count(*) AS messages,
       count(*) FILTER (weather ILIKE '%rain%') AS rain_messages,
       avg(temperature) FILTER (temperature BETWEEN -90 AND 60) AS mean_temperature,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity
FROM project_messages
GROUP BY ALL
