-- uses: current_posts
SELECT q.id,
    CASE WHEN q.accepted_id IS NULL THEN 'accepted_unreadable'
         WHEN a.id IS NULL THEN 'accepted_missing'
         ELSE 'accepted_elsewhere' END AS fault,
    q.accepted_id AS refers_to
FROM questions q LEFT JOIN answers a ON a.id = q.accepted_id
WHERE q.accepted AND a.parent_id IS DISTINCT FROM q.id
UNION ALL
SELECT id, 'parent_missing', parent_id FROM answers
WHERE parent_id NOT IN (SELECT id FROM questions)
