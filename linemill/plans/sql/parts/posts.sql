post_fields AS (
    SELECT *, string_split(line, ',') AS f, [
        CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT) END
        FOR field IN string_split(line, ',')
    ] AS n
    FROM post_lines
),
posts AS (
    SELECT line_id, file_date, n[1] AS post_type, n[2] AS id, coalesce(f[3], '') AS accepted_answer,
        n[4] AS parent_id, n[5] AS score, coalesce(f[6], '') AS tag, n[3] AS accepted_id
    FROM post_fields
    WHERE CASE n[1] WHEN 1 THEN n[2] WHEN 2 THEN n[4] ELSE n[1] END IS NOT NULL
)
