-- uses: usable_records
SELECT * EXCLUDE (appended_at) FROM usable_records
