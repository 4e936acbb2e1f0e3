-- uses: numbered_adjacency, graph, page_titles
SELECT dst AS page, count(*) AS in_links, count(DISTINCT src) AS in_pages,
    min(file_date) AS first_seen, title
FROM edges LEFT JOIN page_titles ON page = dst
WHERE dst > 0 AND dst NOT IN (SELECT page FROM adjacency)
GROUP BY dst, title
