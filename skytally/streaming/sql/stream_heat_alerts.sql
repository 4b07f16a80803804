-- uses: timely_messages
SELECT city, min(event_time) FILTER (temperature >= 32) AS opened_at, min(event_time) FILTER (temperature < 30) AS cleared_at,
       max(temperature) AS peak_temperature
FROM (
    SELECT *, count(*) FILTER (temperature < 30) OVER (
               PARTITION BY city ORDER BY event_time, temperature ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier_clearings
    FROM timely_messages
    WHERE valid_temperature IS NOT NULL
)
GROUP BY city, earlier_clearings
HAVING peak_temperature >= 32
