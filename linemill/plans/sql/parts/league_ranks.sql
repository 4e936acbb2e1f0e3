-- uses: numbered_adjacency, graph, league
league_ranks AS (
    SELECT page, in_links, rank() OVER (ORDER BY in_links) - 1 AS rank
    FROM pages JOIN league USING (page)
)
