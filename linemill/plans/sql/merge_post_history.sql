-- uses: posts
, openers AS (
    SELECT *, (post_type, accepted_answer, parent_id, score, tag) AS content FROM posts
    WHERE id IS NOT NULL
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY line_id)
)
SELECT id, (row_number() OVER edits)::INT AS version, post_type, accepted_answer, parent_id, score,
    tag, file_date AS valid_from, lead(file_date) OVER edits AS valid_to
FROM openers
WINDOW edits AS (PARTITION BY id ORDER BY line_id)
