-- uses: word_rules
, words AS (
    SELECT doc_id, lang,
        lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
    FROM (
        SELECT doc_id, lang, unnest(regexp_split_to_array(text, cuts)) AS piece
        FROM documents, word_rules
    )
    WHERE piece != ''
)
SELECT lang, word, count(*) AS count, count(DISTINCT doc_id) AS doc_count,
    (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word DESC))::INT AS place
FROM words ANTI JOIN stop_words USING (word)
GROUP BY lang, word
QUALIFY place <= 10
