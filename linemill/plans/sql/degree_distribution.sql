-- uses: numbered_adjacency, graph
SELECT direction, degree, count(*) AS pages,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
        / (SELECT count(*) FROM pages) AS share_at_least
FROM (
    SELECT 'in' AS direction, in_links AS degree FROM pages
    UNION ALL
    SELECT 'out', out_links FROM pages
)
GROUP BY direction, degree
