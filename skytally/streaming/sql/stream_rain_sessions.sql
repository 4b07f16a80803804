-- uses: timely_messages
SELECT city, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS messages
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city ORDER BY event_time) AS episode
    FROM (
        SELECT city, event_time,
               event_time > lag(event_time) OVER (PARTITION BY city ORDER BY event_time) + INTERVAL 30 MINUTE AS after_pause
        FROM timely_messages
        WHERE weather ILIKE '%rain%'
    )
)
GROUP BY city, episode
