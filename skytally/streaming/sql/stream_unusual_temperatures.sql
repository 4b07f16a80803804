-- uses: usable_messages, readings
SELECT partition_no, log_offset, city, event_time, temperature, history_min, history_max,
       if(temperature > history_max, 'high', 'low') AS direction
FROM (SELECT *, hour(event_time) AS hour_of_day FROM usable_messages)
JOIN (
    SELECT city, hour(obs_time_utc) AS hour_of_day, min(valid_temp_c) AS history_min, max(valid_temp_c) AS history_max
    FROM readings
    GROUP BY ALL
    HAVING count(valid_temp_c) >= 5
) USING (city, hour_of_day)
WHERE valid_temperature NOT BETWEEN history_min AND history_max
