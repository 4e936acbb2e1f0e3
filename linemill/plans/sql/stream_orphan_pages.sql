-- uses: numbered_adjacency, graph
SELECT page, min(file_date) AS declared_on FROM adjacency
WHERE page NOT IN (SELECT dst FROM edges)
GROUP BY page
