-- uses: poll_documents, city_zones
SELECT seq, city, local_time, tz_name,
       -- The offset of the day before holds unless only the offset of the day after gives back the wall clock.
       CASE WHEN (by_old_offset AT TIME ZONE 'UTC') AT TIME ZONE tz_name <> wall_clock
             AND (by_new_offset AT TIME ZONE 'UTC') AT TIME ZONE tz_name = wall_clock
            THEN by_new_offset ELSE by_old_offset END AS obs_time_utc,
       CAST(date_sub('minute', (wall_clock AT TIME ZONE 'Asia/Bangkok') AT TIME ZONE 'UTC', obs_time_utc) AS INTEGER)
           AS shift_minutes
FROM (
    SELECT *,
           (((wall_clock - INTERVAL 1 DAY) AT TIME ZONE tz_name) AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS by_old_offset,
           (((wall_clock + INTERVAL 1 DAY) AT TIME ZONE tz_name) AT TIME ZONE 'UTC') - INTERVAL 1 DAY AS by_new_offset
    FROM (
        SELECT DISTINCT seq, returned_city AS city, local_time, wall_clock, coalesce(tz_name, 'Asia/Bangkok') AS tz_name
        FROM poll_documents LEFT JOIN city_zones ON city_zones.city = returned_city
        WHERE source = 'weatherapi' AND doc IS NOT NULL
    )
)
