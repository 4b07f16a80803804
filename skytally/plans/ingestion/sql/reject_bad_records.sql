-- uses: screened_polls
SELECT seq, source, city, reason, if(reason = 'missing_key', array_to_string(absent_keys, ','), NULL) AS missing_keys, body
FROM screened_polls
WHERE reason IS NOT NULL
