-- uses: word_rules
title_words AS (
    SELECT
        CASE WHEN regexp_full_match(page, '[+-]?[0-9]+') THEN try_cast(page AS BIGINT) END AS page,
        file_date,
        [word FOR word IN [
            lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
            FOR piece IN regexp_split_to_array(line, cuts) IF piece != ''
        ] IF NOT list_contains(stops, word)] AS words
    FROM title_lines, word_rules
),
words AS (SELECT page, file_date, unnest(words) AS word FROM title_words),
word_counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
