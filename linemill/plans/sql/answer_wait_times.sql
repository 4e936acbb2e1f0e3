-- uses: current_posts
SELECT tag, count(*) AS questions, count(wait) AS answered,
    list_sort(list(wait))[(count(wait) + 1) // 2] AS median_days,
    list_sort(list(wait))[(9 * count(wait) + 9) // 10] AS p90_days
FROM (
    SELECT q.tag, min(a.first_date - q.first_date)::INT AS days, if(days < 0, 0, days) AS wait
    FROM questions q LEFT JOIN answers a ON a.parent_id = q.id
    GROUP BY q.id, q.tag
)
GROUP BY tag
