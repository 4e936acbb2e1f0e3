-- uses: numbered_adjacency, graph, taxed_start, rank_rounds, page_titles
SELECT page, title, rank, in_links
FROM rank_rounds JOIN pages USING (page) LEFT JOIN page_titles USING (page)
WHERE round = 10
ORDER BY rank DESC, page LIMIT 100
