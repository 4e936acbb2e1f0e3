page_titles AS (
    SELECT try_cast(page AS BIGINT) AS page, min(line) AS title
    FROM title_lines WHERE regexp_full_match(page, '[+-]?[0-9]+') GROUP BY 1
)
