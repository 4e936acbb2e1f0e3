rank_start AS (
    SELECT page, declared::INT / count(*) OVER () AS rank, 0.85e0 AS beta,
        0.15e0 / count(*) OVER () AS teleport
    FROM pages
)
