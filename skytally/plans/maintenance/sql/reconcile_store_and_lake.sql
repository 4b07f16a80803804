-- uses: latest_per_key, stored_versions
SELECT coalesce(lake.source, store.source) AS source, coalesce(lake.obs_time_utc, store.obs_time_utc)::DATE AS obs_date,
       count(*) FILTER (store.version IS NULL) AS lake_only, count(*) FILTER (lake.version IS NULL) AS store_only,
       count(*) FILTER (store.version = lake.version) AS in_step,
       count(*) FILTER (store.version < lake.version) AS store_behind,
       count(*) FILTER (store.version > lake.version) AS lake_behind
FROM (SELECT *, struct_pack(ingest_ts, seq) AS version FROM latest_per_key) AS lake
FULL JOIN stored_versions AS store
    ON lake.source = store.source AND lake.city IS NOT DISTINCT FROM store.city AND lake.obs_time_utc = store.obs_time_utc
GROUP BY ALL
