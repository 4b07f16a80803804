-- uses: placed_observations
SELECT cycle_id, count(DISTINCT folder) AS folders,
       array_to_string(list_sort(list(DISTINCT folder))[:5], '; ') || if(folders > 5, ' ...', '') AS preview
FROM placed_observations
GROUP BY cycle_id
