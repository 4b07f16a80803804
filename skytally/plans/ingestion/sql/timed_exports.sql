SELECT * EXCLUDE (part),
       TRY_CAST(
           part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00') || coalesce(nullif(part.seconds, ''), ':00')
               || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ
       ) AT TIME ZONE 'UTC' AS instant
FROM (
    SELECT *,
           regexp_extract(
               obs_time_utc,
               '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:[0-5]\d(?:\.\d{1,6})?)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?)?$',
               ['day', 'clock', 'seconds', 'zone']
           ) AS part
    FROM observation_imports
)
