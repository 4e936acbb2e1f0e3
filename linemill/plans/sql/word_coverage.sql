-- uses: title_words
SELECT *, row_number() OVER so_far AS position,
    sum(count) OVER so_far / sum(count) OVER () AS coverage
FROM word_counts
WINDOW so_far AS (ORDER BY count DESC, word DESC)
