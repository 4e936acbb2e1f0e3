-- uses: current_posts
, counts AS (
    SELECT date_trunc('month', first_date)::DATE AS month, tag, count(*) AS questions
    FROM questions GROUP BY ALL
)
SELECT now.*, now.questions / sum(now.questions) OVER (PARTITION BY now.month) AS share,
    rank() OVER (PARTITION BY now.month ORDER BY now.questions DESC) AS place,
    now.questions - coalesce(earlier.questions, 0) AS change
FROM counts now
LEFT JOIN counts earlier ON earlier.tag = now.tag AND earlier.month + INTERVAL 1 MONTH = now.month
