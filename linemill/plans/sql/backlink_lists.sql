-- uses: numbered_adjacency, graph
SELECT dst AS page, chunk, list(src ORDER BY src) AS sources
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000)::INT AS chunk
    FROM (SELECT DISTINCT src, dst FROM edges)
)
GROUP BY dst, chunk
