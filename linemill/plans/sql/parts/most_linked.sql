-- uses: numbered_adjacency, graph
most_linked AS (
    SELECT *, (row_number() OVER (ORDER BY in_links, page))::INT AS position
    FROM (
        SELECT page, if(page > 0, in_links, 0) AS in_links FROM pages WHERE declared OR page > 0
        ORDER BY 2 DESC, 1 DESC LIMIT 10
    )
)
