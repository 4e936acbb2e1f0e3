-- A pattern that matches any delimiter, and the list of stop words.
word_rules AS (
    SELECT
        '[\r\n' || coalesce(string_agg('\x{' || hex(unicode(c)) || '}', ''), '') || ']' AS cuts,
        (SELECT coalesce(list(word), []) FROM stop_words WHERE word IS NOT NULL) AS stops
    FROM (SELECT unnest(regexp_extract_all(line, '(?s).')) AS c FROM delimiter_lines)
)
