-- uses: listed_cities
SELECT run_id, entry_no, source, city, concat(url_prefix, url_encode(city), url_suffix) AS url
FROM (SELECT *, unnest((SELECT list(providers) FROM providers), recursive := true) FROM listed_cities)
