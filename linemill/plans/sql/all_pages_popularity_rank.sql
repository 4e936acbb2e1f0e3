-- uses: numbered_adjacency, graph
SELECT page, in_links, rank() OVER (ORDER BY in_links) - 1 AS rank,
    percent_rank() OVER (ORDER BY in_links) AS percentile
FROM pages
