-- uses: usable_messages
SELECT city, event_time, temperature, humidity, weather
FROM usable_messages
QUALIFY row_number() OVER (PARTITION BY city ORDER BY event_time DESC, partition_no DESC, log_offset DESC) = 1
