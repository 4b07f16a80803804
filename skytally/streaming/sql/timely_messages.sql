-- uses: usable_messages
SELECT * FROM usable_messages WHERE appended_at <= event_time + INTERVAL 2 HOUR
