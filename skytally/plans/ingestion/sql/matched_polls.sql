-- uses: union_providers, stored_versions
SELECT polls.*, struct_pack(polls.ingest_ts, polls.seq) AS version, held.version AS stored_version
FROM union_providers AS polls
LEFT JOIN stored_versions AS held
    ON polls.source = held.source AND polls.city IS NOT DISTINCT FROM held.city AND polls.obs_time_utc = held.obs_time_utc
