-- uses: league_ranks
SELECT page, rank FROM league_ranks
