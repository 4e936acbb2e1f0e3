-- uses: posts
current_posts AS (
    SELECT *, min(file_date) OVER (PARTITION BY id) AS first_date FROM posts WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
),
answers AS (SELECT * FROM current_posts WHERE post_type = 2),
questions AS (
    SELECT *, accepted_answer != '' AS accepted,
        (SELECT count(*) FROM answers a WHERE a.parent_id = q.id) AS answer_count
    FROM current_posts q WHERE post_type = 1
)
