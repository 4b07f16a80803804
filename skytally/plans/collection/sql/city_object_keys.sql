SELECT *, count(*) OVER (PARTITION BY object_key) AS spellings
FROM (
    SELECT city, 'weather_data/' || lower(replace(replace(city, ' ', '_'), 'İ', 'i̇')) || '.json' AS object_key,
           count(DISTINCT response_id) AS responses
    FROM api_responses
    GROUP BY city
)
