-- uses: applied_polls
SELECT count(*) FILTER (creates) AS upserted, count(*) FILTER (modifies) AS modified, count(*) AS ops FROM applied_polls
