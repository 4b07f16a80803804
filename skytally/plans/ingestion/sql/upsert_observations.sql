-- uses: lake_rows, store_rows
SELECT * EXCLUDE (was_stored),
       CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER (PARTITION BY source, city, obs_time_utc) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT *, true AS was_stored FROM store_rows UNION ALL SELECT *, false FROM lake_rows)
QUALIFY row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY ingest_ts DESC, seq DESC, was_stored DESC) = 1
