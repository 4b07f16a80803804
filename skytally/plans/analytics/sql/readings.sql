-- uses: latest_per_key
SELECT *, date_trunc('hour', obs_time_utc) AS hour_start, obs_time_utc::DATE AS obs_date,
       CASE WHEN temp_c BETWEEN -90 AND 60 THEN temp_c END AS valid_temp_c,
       nullif(lower(trim(condition, ' ')), '') AS tidy_condition,
       coalesce(condition ILIKE '%rain%', false) AS rainy
FROM latest_per_key
WHERE city IS NOT NULL
