-- uses: named_adjacency, graph, taxed_start, rank_rounds
SELECT page, rank FROM rank_rounds WHERE round = 10
