-- uses: poll_documents
SELECT *,
       if(source = 'weatherapi', (wall_clock AT TIME ZONE 'Asia/Bangkok') AT TIME ZONE 'UTC', epoch_time) AS obs_time_utc,
       list_sort([
           name FOR name IN ['city', 'country', 'condition', 'lat', 'lon', 'temp_c', 'humidity', 'pressure_hpa', 'raw']
               || if(source = 'weatherapi', ['obs_time_utc', 'wind_kph'], ['dt', 'wind_speed'])
           IF NOT list_contains(json_keys(doc), name)
       ]) AS absent_keys,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'fetch_failed'
            WHEN source NOT IN ('weatherapi', 'openweathermap') THEN 'unknown_source'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN len(absent_keys) > 0 THEN 'missing_key'
            WHEN obs_time_utc IS NULL THEN 'bad_time' END AS reason
FROM poll_documents
