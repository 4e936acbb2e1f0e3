-- uses: word_stats, most_linked, league_ranks
SELECT 'word_count' AS report, word || chr(9) || count AS line, NULL::INT AS position
FROM word_counts
UNION ALL SELECT 'top_words', word || chr(9) || count, position FROM best_words
UNION ALL SELECT 'top_word_stats', stat || chr(9) || value, position FROM word_stats
UNION ALL SELECT 'orphan_pages', page::VARCHAR, NULL FROM pages WHERE in_links = 0
UNION ALL SELECT 'top_linked_pages', page || chr(9) || in_links, position FROM most_linked
UNION ALL SELECT 'popularity_league', page || chr(9) || rank, position::INT
FROM (SELECT *, row_number() OVER (ORDER BY rank, page) AS position FROM league_ranks)
