SELECT run_id, CAST(generate_subscripts(entries, 1) AS INTEGER) AS entry_no, unnest(entries) AS city
FROM (
    SELECT run_id,
           regexp_extract_all(coalesce(city_list, 'Tan Orvel City'), '[^,\s\pZ]([^,]*[^,\s\pZ])?') AS entries
    FROM collector_runs
)
