rank_start AS (
    SELECT page, declared::INT / count(*) OVER () AS rank, 1e0 AS beta, 0e0 AS teleport FROM pages
)
