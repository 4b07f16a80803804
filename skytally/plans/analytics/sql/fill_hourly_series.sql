-- uses: hourly_temperatures
SELECT *, false AS interpolated FROM hourly_temperatures
UNION ALL
SELECT city, hour_start + to_hours(step), temp_c + (next_temp_c - temp_c) * step / span, true
FROM (
    SELECT *, unnest(range(1, span)) AS step
    FROM (
        SELECT *, lead(temp_c) OVER series AS next_temp_c, date_diff('hour', hour_start, lead(hour_start) OVER series) AS span
        FROM hourly_temperatures
        WINDOW series AS (PARTITION BY city ORDER BY hour_start)
    )
    WHERE span <= 7
)
