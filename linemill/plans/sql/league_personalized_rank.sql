-- uses: numbered_adjacency, graph, league_start, rank_rounds
SELECT page, rank, page IN (SELECT page FROM league) AS in_league FROM rank_rounds WHERE round = 10
