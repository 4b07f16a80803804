-- uses: project_messages
SELECT response_id, 'weather_data' AS topic, city, temperature, humidity, weather, "timestamp",
       to_json(struct_pack(city, temperature, humidity, weather, "timestamp"))::VARCHAR AS value
FROM project_messages
