link_ids AS (
    SELECT line_id, file_date, [
        CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN try_cast(piece AS BIGINT) END
        FOR piece IN regexp_extract_all(line, '[^: ]+')
    ] AS ids
    FROM link_lines
),
adjacency AS (
    SELECT line_id, file_date, ids[1] AS page, ids[2:] AS links
    FROM link_ids WHERE len(ids) > 0 AND list_count(ids) = len(ids)
)
