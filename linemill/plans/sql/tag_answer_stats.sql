-- uses: cases
SELECT *, tag || ' ' || chr(9) || ' ' || concat_ws('  ',
    solved, round(coalesce(avg_answers_solved, -100)::DECIMAL(30, 10), 1), '|',
    unsolved, round(coalesce(avg_answers_unsolved, -100)::DECIMAL(30, 10), 1)
) AS report_line
FROM tag_stats
