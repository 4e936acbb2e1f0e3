-- uses: title_words
SELECT word, count(*) AS count, min(file_date) AS first_seen, max(file_date) AS last_seen
FROM words GROUP BY word
