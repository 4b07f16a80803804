-- uses: provider_records, good_payloads
SELECT source, city, obs_time_utc, country, lat, lon, 'current' AS obs_type, temp_c, humidity, pressure_hpa,
       if(source = 'weatherapi', coalesce(wind_kph, 0) / 3.6::DOUBLE, wind_speed) AS wind_speed_ms, condition,
       ingest_ts, response_id AS seq
FROM (
    SELECT *,
           CASE WHEN dt BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(dt * 1000000)
                WHEN regexp_full_match(local_time, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):\d\d?')
                THEN (try_strptime(local_time, '%Y-%m-%d %H:%M') AT TIME ZONE 'Asia/Bangkok') AT TIME ZONE 'UTC'
           END AS obs_time_utc
    FROM provider_records
)
JOIN (
    SELECT DISTINCT response_id, ingest_ts
    FROM good_payloads
    WHERE list_bool_and(if(
        source = 'weatherapi',
        json_exists(doc, ['$.location.name', '$.location.country', '$.location.lat', '$.location.lon',
                          '$.current.last_updated', '$.current.temp_c', '$.current.humidity',
                          '$.current.pressure_mb', '$.current.wind_kph', '$.current.condition.text']),
        json_exists(doc, ['$.name', '$.sys.country', '$.coord.lat', '$.coord.lon', '$.dt', '$.main.temp',
                          '$.main.humidity', '$.main.pressure', '$.wind.speed', '$.weather[0].description'])
    ))
) USING (response_id)
WHERE obs_time_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY ingest_ts DESC, response_id DESC) = 1
