-- uses: best_words
SELECT * FROM best_words
