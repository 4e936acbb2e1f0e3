-- uses: posts
, asked AS (
    SELECT id, tag, file_date AS asked_on FROM posts WHERE post_type = 1
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date, tag DESC) = 1
)
SELECT * FROM asked
WHERE asked_on + 7 < (SELECT max(file_date) FROM posts WHERE post_type IN (1, 2))
    AND NOT EXISTS (
        SELECT 1 FROM posts
        WHERE post_type = 2 AND parent_id = asked.id AND file_date <= asked_on + 7
    )
