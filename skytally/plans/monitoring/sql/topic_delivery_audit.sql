-- uses: usable_records
WITH resends AS (
    SELECT topic, partition_no, log_offset, true AS is_resend
    FROM (SELECT DISTINCT * FROM topic_records) SEMI JOIN usable_records USING (topic, partition_no, log_offset)
    QUALIFY row_number() OVER (PARTITION BY topic, payload ORDER BY appended_at, partition_no, log_offset) > 1
)
SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(DISTINCT log_offset) AS records, count(*) - records AS redelivered,
       count(DISTINCT log_offset) FILTER (is_resend) AS resent,
       last_offset - first_offset + 1 - records AS missing_offsets
FROM topic_records LEFT JOIN resends USING (topic, partition_no, log_offset)
GROUP BY topic, partition_no
