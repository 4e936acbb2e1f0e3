-- uses: title_words
, pairs AS (
    SELECT first_word, second_word, count(*) AS count
    FROM (SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word FROM title_words)
    WHERE second_word IS NOT NULL
    GROUP BY ALL
)
SELECT *, count * sum(count) OVER ()
    / sum(count) OVER (PARTITION BY first_word) / sum(count) OVER (PARTITION BY second_word) AS lift
FROM pairs
QUALIFY count >= 5
