-- uses: usable_records
SELECT *, CASE WHEN temperature BETWEEN -90 AND 60 THEN temperature END AS valid_temperature
FROM usable_records
WHERE topic = 'weather_data'
