-- uses: union_providers
SELECT *, strftime(obs_time_utc, '%Y-%m-%d') AS dt, strftime(obs_time_utc, '%H') AS "hour",
       'weather/source=' || source || '/dt=' || dt || '/hour=' || "hour" AS folder
FROM union_providers
