-- uses: store_rows
SELECT source, city, obs_time_utc, max(struct_pack(ingest_ts, seq)) AS version FROM store_rows GROUP BY ALL
