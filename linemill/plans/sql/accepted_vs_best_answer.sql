-- uses: current_posts
SELECT tag, count(*) AS questions, count(*) FILTER (gap = 0) AS accepted_is_best,
    avg(gap) AS avg_gap, max(gap) AS max_gap
FROM (
    SELECT q.tag, max(a.score) - max(a.score) FILTER (a.id = q.accepted_id) AS gap
    FROM questions q JOIN answers a ON a.parent_id = q.id
    GROUP BY q.id, q.tag
    HAVING count(a.score) >= 2 AND gap IS NOT NULL
)
GROUP BY tag
