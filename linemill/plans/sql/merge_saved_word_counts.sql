-- uses: title_words
SELECT word, count(*) AS count, count(DISTINCT quarter) AS quarters, min(quarter) AS first_quarter
FROM (SELECT word, date_trunc('quarter', file_date)::DATE AS quarter FROM words)
GROUP BY word
