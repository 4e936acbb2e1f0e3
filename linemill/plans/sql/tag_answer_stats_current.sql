-- uses: current_posts
SELECT tag,
    count(*) FILTER (accepted) AS solved,
    avg(answer_count) FILTER (accepted) AS avg_answers_solved,
    count(*) FILTER (NOT accepted) AS unsolved,
    avg(answer_count) FILTER (NOT accepted) AS avg_answers_unsolved,
    avg(accepted::INT) AS solved_share
FROM questions GROUP BY tag
