-- uses: numbered_adjacency, graph
SELECT *,
    (SELECT count(DISTINCT src) FROM edges WHERE dst = page) AS in_pages,
    (SELECT count(DISTINCT dst) FROM edges WHERE src = page) AS out_pages
FROM pages
