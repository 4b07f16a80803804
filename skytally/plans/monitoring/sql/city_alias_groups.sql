-- uses: poll_documents
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([city, returned_city]) AS city, unnest([returned_city, city]) AS other
    FROM poll_documents
    WHERE returned_city IS NOT NULL
), reachable AS (
    SELECT city, city AS member FROM links
    UNION
    SELECT reachable.city, links.other FROM reachable JOIN links ON links.city = reachable.member
)
SELECT city, min(member) AS group_name, count(*) AS group_size FROM reachable GROUP BY city
