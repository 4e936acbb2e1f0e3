-- uses: posts
SELECT line_id, post_type, id, accepted_answer, parent_id, score, tag FROM posts
