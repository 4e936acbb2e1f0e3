-- uses: league
rank_start AS (
    SELECT page, if(member, 1 / sum(member::INT) OVER (), 0) AS rank, 0.85e0 AS beta,
        0.15e0 * rank AS teleport
    FROM (SELECT page, page IN (SELECT page FROM league) AS member FROM pages)
)
