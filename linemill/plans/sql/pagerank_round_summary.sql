-- uses: named_adjacency, graph, untaxed_start, rank_rounds
SELECT now.round, count(*) FILTER (now.rank > 0) AS ranked_pages, sum(now.rank) AS total_rank,
    max(now.rank) AS max_rank, sum(abs(now.rank - earlier.rank)) AS change
FROM rank_rounds now
LEFT JOIN rank_rounds earlier ON earlier.page = now.page AND earlier.round = now.round - 1
GROUP BY now.round
