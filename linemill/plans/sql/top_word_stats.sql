-- uses: word_stats
SELECT stat, value FROM word_stats
