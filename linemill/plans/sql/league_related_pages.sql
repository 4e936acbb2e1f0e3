-- uses: numbered_adjacency, graph, league
, sources AS (
    SELECT *, count(*) OVER (PARTITION BY dst) AS size
    FROM (SELECT DISTINCT src, dst FROM edges WHERE src != dst AND dst > 0)
)
SELECT a.dst AS page, b.dst AS related, count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity,
    (row_number() OVER (PARTITION BY a.dst ORDER BY similarity DESC, b.dst DESC))::INT AS place
FROM sources a JOIN sources b ON a.src = b.src AND a.dst != b.dst
WHERE a.dst IN (SELECT page FROM league)
GROUP BY a.dst, b.dst, a.size, b.size
QUALIFY place <= 10
