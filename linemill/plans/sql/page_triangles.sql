-- uses: numbered_adjacency, graph
, pairs AS (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM edges WHERE src != dst
),
ends AS (SELECT unnest([low, high]) AS node FROM pairs),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS node
    FROM pairs a JOIN pairs b ON b.low = a.high JOIN pairs c ON c.low = a.low AND c.high = b.high
)
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM (
    SELECT page,
        (SELECT count(*) FROM ends WHERE node = page) AS neighbours,
        (SELECT count(*) FROM corners WHERE node = page) AS triangles
    FROM pages
)
