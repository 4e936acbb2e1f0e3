-- uses: title_words
SELECT * FROM word_counts
