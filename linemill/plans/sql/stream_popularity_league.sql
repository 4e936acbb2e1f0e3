-- uses: league_ranks
SELECT * FROM league_ranks
