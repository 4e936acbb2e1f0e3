-- uses: title_words
best_words AS (
    SELECT *, (row_number() OVER (ORDER BY count, word))::INT AS position
    FROM (SELECT * FROM word_counts ORDER BY count DESC, word DESC LIMIT 10)
)
