-- uses: poll_documents
SELECT DISTINCT a.seq AS weatherapi_seq, b.seq AS openweathermap_seq, cycle_id, city,
       a.temp_c AS weatherapi_temp_c, b.temp_c AS openweathermap_temp_c
FROM poll_documents AS a JOIN poll_documents AS b USING (cycle_id, city)
WHERE a.source = 'weatherapi' AND b.source = 'openweathermap'
  AND b.ingest_ts BETWEEN a.ingest_ts - INTERVAL 10 MINUTE AND a.ingest_ts + INTERVAL 10 MINUTE
  AND round(abs(a.temp_c - b.temp_c), 6) >= 2
