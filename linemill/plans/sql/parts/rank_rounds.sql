-- Ten rounds from rank_start, which gives each page its first rank, beta and teleport.
rank_rounds AS (
    SELECT 0 AS round, page, rank::DOUBLE AS rank FROM rank_start
    UNION ALL
    SELECT round + 1, dst, any_value(beta) * sum(rank_rounds.rank * share) + any_value(teleport)
    FROM rank_rounds
    JOIN (
        SELECT src, dst, 1 / out_links AS share FROM edges JOIN pages ON page = src
        UNION ALL
        SELECT page, page, 0 FROM pages
    ) ON src = rank_rounds.page
    JOIN rank_start ON rank_start.page = dst
    WHERE round < 10
    GROUP BY round, dst
)
