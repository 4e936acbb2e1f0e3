-- uses: current_posts
SELECT id, tag,
    (row_number() OVER (PARTITION BY tag ORDER BY answer_count DESC, id DESC))::INT AS place,
    answer_count AS answers, accepted,
    (SELECT max(score) FROM answers a WHERE a.parent_id = q.id) AS best_score
FROM questions q
QUALIFY place <= 10
