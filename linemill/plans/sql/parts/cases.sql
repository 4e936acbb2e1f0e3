-- uses: posts
cases AS (
    SELECT id, tag IS NOT NULL AS has_question, coalesce(tag, '') AS tag,
        coalesce(accepted, false) AS accepted, coalesce(answers, 0) AS answers
    FROM (
        SELECT id, tag, accepted_answer != '' AS accepted FROM posts WHERE post_type = 1
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY tag DESC, accepted DESC) = 1
    )
    FULL JOIN (
        SELECT parent_id AS id, count(*) AS answers FROM posts WHERE post_type = 2 GROUP BY 1
    ) USING (id)
),
tag_stats AS (
    SELECT tag,
        count(*) FILTER (is_solved) AS solved,
        avg(answers) FILTER (is_solved) AS avg_answers_solved,
        count(*) FILTER (NOT is_solved) AS unsolved,
        avg(answers) FILTER (NOT is_solved) AS avg_answers_unsolved
    FROM (SELECT *, accepted AND answers > 0 AS is_solved FROM cases)
    GROUP BY tag
)
